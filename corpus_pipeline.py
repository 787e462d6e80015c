"""Turn raw documents into a tokenised training mix.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Filters out toxic documents, removes near duplicates, samples sources according to their weights,
and tokenises the text. Each stage's output is materialised under `spark.checkpoint.dir` before
the next stage reads it.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from flowtally.llm import queries
from flowtally.llm.byte_bpe import encode_and_decode
from flowtally.llm.jaccard import drop_near_duplicates
from flowtally.llm.toxicity import drop_toxic
from flowtally.session import build_session
from flowtally.sources.scratch import release_shuffles, scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table in `sf_dir`.

    Each row is classified independently on its full text. All columns are preserved, and documents
    with no words are kept.
    """
    return drop_toxic(docs, queries.train_default_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, with all its columns.

    Similarity is computed on the full text, and identical rows are deduplicated. Documents with
    no words are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per sample with the sampled text.

    Null or blank texts produce no rows, and long texts may be only partly included. Duplicate rows
    count separately. Other columns are preserved; rows with the same id, source and text all take
    those values from one of the rows.
    """
    return queries.plan_default_mix(docs).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as token ids and flag whether they decode to the original.

    Null text yields no tokens, duplicate rows are encoded separately, and input columns other than
    `doc_id` and `source` are dropped.
    """
    return encode_and_decode(docs, queries.load_default_vocabulary(spark)).selectExpr(
        "doc_id",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
