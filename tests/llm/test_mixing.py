from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from xxhash import xxh64_intdigest

from flowtally.llm.mixing import (
    assign_cyclic_weights,
    permute,
    plan_mix,
    compute_source_targets,
)
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import assert_rows_equal, get_query_plan

BLOCK, SHARD = 8, 100


def make_source_corpus_df(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    return with_conflicting_columns(
        documents.selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def plan(documents):
    weights_df = assign_cyclic_weights(documents, (1, 2, 3))
    return plan_mix(documents, weights_df, block_size=BLOCK, shard_size=SHARD)


def spark_xxhash64(*values):
    """Reproduce Spark's `xxhash64`. Python ints hash as longs; NumPy ints keep their own width."""
    state = 42
    for value in values:
        if isinstance(value, str):
            state = xxh64_intdigest(value.encode(), state)
        elif value is not None:
            state = xxh64_intdigest(np.asarray(value).tobytes(), state)
    return state - 2**64 * (state >= 2**63)


def swap_or_not_shuffle(items, key):
    """Permute an entire list with the swap-or-not shuffle."""
    size = len(items)
    for step in np.arange(24, 0, -1, dtype=np.int32):
        partners = [(spark_xxhash64(key, step) - index) % size for index in range(size)]
        items = [
            items[
                partner if spark_xxhash64(key, step, max(index, partner)) < 0 else index
            ]
            for index, partner in enumerate(partners)
        ]
    return items


def targets_by_bisection(sizes, weights):
    low, high = 0, sizes.total()
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(3 * sizes[source], mid * weights[source]) for source in weights
        }
        low, high = (mid, high) if sum(targets.values()) < sizes.total() else (low, mid)
    return targets


def brute_force_sample(rows, source, target):
    """Sample shuffled blocks of a source's words until the word count is closest to the target."""
    row_indices = [index for index, row in enumerate(rows) if row.source == source]
    row_indices.sort(
        key=lambda index: spark_xxhash64(rows[index].doc_id, source, rows[index].text)
    )
    words = [
        (index, word) for index in row_indices for word in split_words(rows[index].text)
    ]
    blocks = [words[start : start + BLOCK] for start in range(0, len(words), BLOCK)]
    num_full, shuffled = len(words) // BLOCK, []
    for epoch in range(3):
        shuffled += (
            swap_or_not_shuffle(
                blocks[:num_full], spark_xxhash64(np.int32(0), source, epoch)
            )
            + blocks[num_full:]
        )
    abs_errors = [
        abs(total - target) for total in accumulate(map(len, shuffled), initial=0)
    ]
    return [word for block in shuffled[: np.argmin(abs_errors)] for word in block]


@pytest.fixture(scope="module")
def documents(spark):
    """Build a corpus in which each generated word encodes its document ID and position."""
    rng = Random(14)
    sources = ["Z"] * 200 + ["a"] * 60 + ["é"] * 3 + [None] * 40
    lengths = [5000, *(rng.randint(1, 60) for _ in sources)]
    rows = [
        (
            n,
            " "
            + "\t ".join(f"{n}:{position}" for position in range(lengths[n]))
            + "\n",
            source,
        )
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, " ", "a"),
        (None, "no id", "a"),
        *[(902, "twice over", "é")] * 2,
    ]
    return make_source_corpus_df(spark, rows + edge_cases)


@pytest.fixture(scope="module")
def mix(documents):
    return plan(documents)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_returns_each_index_once(spark, size):
    permutations = [permute(col("id"), lit(size), lit(key)) for key in (1, 2)]
    first, second = zip(*spark.range(size).select(*permutations).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    if size == 1000:
        assert abs(np.corrcoef([first, second, range(size)])[0, 1:]).max() < 0.1


def test_weights_cycle_in_code_point_order(documents):
    expected = [("Z", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)]
    assert_rows_equal(assign_cyclic_weights(documents, (1, 2, 3)), expected)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [
        ("tiny", 10, 3.0),
        ("small", 100, 1.0),
        ("large", 890, 1.0),
        ("empty", 0, 2.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source STRING, source_size BIGINT, weight DOUBLE"
    )
    for budget_ratio, expected in ((1, [30, 300, 670, 0]), (5, [30, 300, 2670, 0])):
        assert [
            row.target
            for row in compute_source_targets(sources_df, budget_ratio, 3).collect()
        ] == expected


def test_sources_meet_targets_and_are_exhausted_before_repeating(documents, mix):
    usage = mix.usage().toPandas()
    assert len(usage) == documents.count()
    by_source = usage.groupby("source", dropna=False)
    assert by_source.target.max().sum() == pytest.approx(usage["size"].sum())
    for _, rows in by_source:
        target = rows.target.max()
        epochs = rows.target.max() / rows["size"].sum()
        assert abs(rows.taken.sum() - target) <= BLOCK / 2
        assert epochs <= 3
        lower_bound = np.floor(epochs) * rows["size"]
        upper_bound = np.ceil(epochs) * rows["size"]
        assert rows.taken.between(lower_bound, upper_bound).all()
    assert "EvalPython" not in get_query_plan(mix.usage())


def test_sampled_words_match_brute_force(documents, mix):
    rows = documents.collect()
    sizes = Counter(row.source for row in rows for _ in split_words(row.text))
    targets = targets_by_bisection(sizes, {"Z": 1, "a": 2, "é": 3, None: 1})
    sampled = [
        word
        for source in targets
        for word in brute_force_sample(rows, source, targets[source])
    ]
    counts_by_row = Counter(index for index, _ in sampled)
    expected = [(row.doc_id, counts_by_row[index]) for index, row in enumerate(rows)]
    assert_rows_equal(mix.usage().select("doc_id", "taken"), expected)
    word_counts = Counter(
        word for row in mix.documents(documents).collect() for word in row.text.split()
    )
    assert word_counts == Counter(word for _, word in sampled)


@pytest.mark.usefixtures("large_cluster_plans")
def test_mix_is_independent_of_partitioning(documents, mix):
    assert_rows_equal(plan(documents.repartition(5)).usage(), mix.usage().collect())


def test_shard_counts_have_multinomial_variance(mix):
    by_shard = mix.slots.groupBy("shard")
    counts = by_shard.agg(F.count("*"), expr("count_if(source = 'a')")).collect()
    source_counts = [
        source_count for _, num_slots, source_count in counts if num_slots == SHARD
    ]
    assert len(source_counts) >= len(counts) - 1
    proportion = np.mean(source_counts) / SHARD
    assert 0.3 < np.var(source_counts) / (SHARD * proportion * (1 - proportion)) < 2.5


def test_blocks_and_documents_contain_same_sampled_words(documents, mix):
    blocks = mix.blocks(documents).collect()
    mixed_df = mix.documents(documents)
    assert mixed_df.dtypes == documents.dtypes
    rows = mixed_df.collect()
    word_counts = Counter(word for row in rows for word in split_words(row.text))
    assert word_counts == Counter(word for block in blocks for word in block.tokens)
    assert word_counts.total() == mix.usage().agg(F.sum("taken")).first()[0]
    assert all(row.n_chars == len(row.text) and row.words == "extra" for row in rows)

    partial_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.tokens) != BLOCK
    )
    assert set(partial_counts.values()) <= {1}
    assert len({(block.shard, block.position) for block in blocks}) == len(blocks)
    assert_rows_equal(
        mixed_df.where("source = 'é'"), documents.where("source = 'é'").collect() * 3
    )


@pytest.mark.usefixtures("large_cluster_plans")
def test_heavily_duplicated_rows_are_preserved_without_partition_skew(spark):
    skewed_df = make_source_corpus_df(
        spark, [(None, "the same again", "a")] * 2000 + [(1, "another text", "a")]
    )
    mix = plan(skewed_df)
    mixed_df = mix.documents(skewed_df)
    assert_rows_equal(mixed_df, skewed_df.collect())
    for df in (mix.layout, mixed_df):
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        assert max(count for _, count in partition_counts) < 1500


def test_handles_empty_input_and_null_text(spark):
    assert_rows_equal(plan(make_source_corpus_df(spark, [])).usage(), [])
    null_text_df = make_source_corpus_df(spark, [(1, None, None)])
    mix = plan(null_text_df)
    assert_rows_equal(mix.usage(), [(1, 0, 0, 0.0, 0, None)])
    assert_rows_equal(mix.documents(null_text_df), [])
