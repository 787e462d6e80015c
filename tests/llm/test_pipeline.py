"""End-to-end corpus pipeline tests. A made-up word is used as a placeholder for toxic language."""

from collections import Counter
from random import Random

import pyarrow as pa

import corpus_pipeline
from flowtally.llm.queries import load_default_vocabulary
from flowtally.sources.scratch import scratch_table
from tests.llm.support import (
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)


def write_documents(spark, data_dir, documents, labels):
    df = spark.createDataFrame(documents, "doc_id BIGINT, text STRING, source STRING")
    df = with_conflicting_columns(
        df.selectExpr("*", "string(NULL) AS lang", "length(text) AS n_chars")
    )
    df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(21)
    clean = [
        (n, prose(rng, 20_000 if n == 0 else 200), "abc"[n % 3]) for n in range(150)
    ]
    toxic = [(n, f"{prose(rng, 50)} grawlix", "a") for n in range(200, 260)]
    duplicates = [
        (300 + n, apply_random_edits(rng, text, n % 3), "b")
        for n, text, _ in clean[:20]
    ]
    duplicates.append(clean[30])
    edge_cases = [(400, None, "a"), (401, "", None), (None, prose(rng, 300), None)]
    labels = (
        [(n, 0) for n in range(100)]
        + [(n, 1) for n in range(200, 240)]
        + [(None, None)]
    )
    stage_dfs = [
        write_documents(
            spark, tmp_path, clean + toxic + duplicates + edge_cases, labels
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch_table(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered, deduplicated, mixed, encoded = (df.collect() for df in stage_dfs)
    assert Counter(row[:3] for row in filtered) == Counter(
        clean + duplicates + edge_cases
    )
    assert Counter(row[:3] for row in deduplicated) == Counter(clean + edge_cases)
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert word_counts.pop(None) == 900
    assert [
        round(6 * word_counts[source] / word_counts.total(), 1) for source in "abc"
    ] == [1, 2, 3]
    decoded = load_default_vocabulary(spark).decode(
        pa.array([row.token_ids for row in encoded])
    )
    assert sorted(decoded.to_pylist()) == sorted(row.text.encode() for row in mixed)
    assert all(row.round_trips for row in encoded)


def test_handles_empty_corpus(spark, tmp_path):
    write_documents(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
