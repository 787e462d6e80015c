"""Run the operators with default settings on a directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from flowtally.functions.columns import named
from flowtally.llm import toxicity
from flowtally.llm.byte_bpe import ByteBpe, encode_and_decode
from flowtally.llm.collocations import build_phrase_graph, rank_collocations
from flowtally.llm.crf import ChainCrf
from flowtally.llm.decontamination import find_contamination
from flowtally.llm.jaccard import similarity_components
from flowtally.llm.main_text import extract_main_text, train_extractor
from flowtally.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from flowtally.llm.neighbours import nearest_neighbours
from flowtally.llm.page_layouts import generate_labelled_pages
from flowtally.llm.suffix_tree import score_texts, train_suffix_tree
from flowtally.llm.token_counts import TokenCounter, count_tokens
from flowtally.llm.url_filter import Rule, classify_urls
from flowtally.llm.vocabularies import read_vocabulary

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout set, one of `n_folds` hash-based folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def train_default_toxicity_model(
    documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train on three quarters of `labels`, holding out the rest for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(documents, labels.where(~held_out(4)))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    return ByteBpe.from_rank_file(
        read_vocabulary(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def train_default_extractor(spark: SparkSession, n_pages: int = 2_000) -> ChainCrf:
    """Train a main text extractor on `n_pages` synthetic pages, as real pages are unlabelled."""
    return train_extractor(generate_labelled_pages(spark, n_pages), max_pages=n_pages)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, train_default_toxicity_model(documents, data_dir)
    )
    predicted = f"int(score >= {toxicity.THRESHOLD!r}D)"
    return scored.select(
        "doc_id", *named(held_out=held_out(4), score="score", predicted=predicted)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its group at a Jaccard threshold of 0.75."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using `URL_RULES`, falling back to the host link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    tree = train_suffix_tree(documents.where(~held_out(7)))
    return score_texts(documents, tree).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix using `SOURCE_WEIGHTS`."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).usage()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token ids and decoded text to audit tokenization."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main `text`, one block per line; empty if it has no article or HTML."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), train_default_extractor(spark)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `CONTEXT_LENGTH`."""
    counter = TokenCounter.from_json(
        read_vocabulary(spark, "word_bpe_49k.json", tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_LENGTH} AS over_limit",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2 to 5 words, at least 100 occurrences)."""
    return rank_collocations(
        build_phrase_graph(read_table(spark, data_dir, "documents"))
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with `benchmark` and a checksum of the matched items."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
        "overlap.longest_match",
    )
