import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm import tasks
from flowtally.llm.words import hash_words_with_boundaries, shingle_sets
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, shingles_of, split_words

TEXTS = st.lists(
    st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=30), min_size=1, max_size=6
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS, width=st.integers(1, 6))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [set(row) for row in shingle_sets(pa.array(texts), width).lists()]
    unhashed = [shingles_of(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


def test_sliced_udf_processes_all_rows_without_truncation(spark):
    sizes = [0, tasks.SLICE_SIZE // 2, 3 * tasks.SLICE_SIZE, 0, 1, tasks.SLICE_SIZE]
    df = make_corpus_df(spark, [(size, "x" * size) for size in sizes]).coalesce(1)
    identity_udf = tasks.sliced_udf(spark, lambda texts: texts, "string")
    assert df.where(identity_udf("text") == df.text).count() == len(sizes)


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tasks.WordMemo, "CAPACITY", 3)
    cache = tasks.WordMemo(len)
    assert [cache["x" * size] for size in range(60)] == list(range(60))
    assert len(cache) <= 3


def test_words_and_boundary_markers_map_one_to_one_to_hashes():
    variants = [
        "x" * size + suffix
        for size in range(30)
        for suffix in ("a", "A", "b", "\x00", "é")
    ]
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), " ".join(variants)]
    hashed = hash_words_with_boundaries(pa.array(texts))
    words = [[None, *split_words(text), None] for text in texts]
    assert list(hashed.lengths) == list(map(len, words))
    pairs = set(zip(sum(words, []), hashed.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.values))
