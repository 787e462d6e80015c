"""Test token encoding and counting against the reference libraries, tiktoken and tokenizers."""

import json
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from flowtally.llm import queries
from flowtally.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from flowtally.llm.token_counts import TokenCounter, count_merges, count_tokens
from flowtally.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    generate_unicode_texts,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, get_query_plan

LONG_TEXTS = [prose(Random(15), 100_000), "ab" * 10_000, " " * 5000 + "=" * 5001]
ROWS = [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS]]


def get_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_json(get_tokenizer_path("word_bpe_49k.json").read_text())


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_on_multilingual_text(name):
    vocabulary = ByteBpe.from_rank_file(get_tokenizer_path(name).read_text())
    texts = generate_unicode_texts(16, 3000)
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(get_reference_encoder(vocabulary), texts))
    assert vocabulary.decode(token_ids[7:]).to_pylist() == [
        text.encode() for text in texts[7:]
    ]


def test_encoding_round_trips_edge_case_rows(spark, vocabulary):
    encode = get_reference_encoder(vocabulary)
    for rows in (ROWS, []):
        result_df = decode_ids(
            encode_texts(make_corpus_df(spark, rows), vocabulary), vocabulary
        )
        expected = [(encode(text), (text or "").encode(), "extra") for _, text in rows]
        assert_rows_equal(result_df.select("token_ids", "decoded", "score"), expected)


def test_unknown_ids_decode_to_null(vocabulary):
    token_ids = pa.array(
        [[64], None, [], [64, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_token_digests_on_sample_data(spark, sample_dir, sample, vocabulary):
    encode = get_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in sample:
        token_ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.token_digests(spark, sample_dir)
    assert get_query_plan(result_df).count(") ArrowEvalPython") == 1
    assert_rows_equal(result_df, expected)


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert (
        count_merges([1, 2, 3], {(1, 2): (1, 4), (2, 3): (0, 5), (4, 3): (2, 6)}) == 1
    )
    assert count_merges([1, 1, 1], {(1, 1): (0, 2), (2, 1): (1, 3)}) == 2
    assert count_merges([1, 1, 1], {(1, 1): (0, 2), (1, 2): (1, 3)}) == 1
    assert count_merges([], {}) == 0


def test_token_counts_match_tokenizer_on_multilingual_text(counter, library_count):
    texts = generate_unicode_texts(17, 3000)
    assert counter.count(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_token_counts_on_edge_case_rows(spark, counter, library_count):
    for rows in (ROWS, []):
        result_df = count_tokens(make_corpus_df(spark, rows), counter).select(
            "text", "n_tokens", "score"
        )
        assert_rows_equal(
            result_df, [(text, library_count(text), "extra") for _, text in rows]
        )


def test_token_counts_on_sample_data(spark, sample_dir, sample, library_count):
    counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in sample
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 2048) for row in counts],
    )


def test_rejects_unsupported_or_missing_vocabularies(spark, tmp_path):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="split pattern"):
        TokenCounter.from_json(
            json.dumps({"model": {"type": "Unigram"}, "pre_tokenizer": None})
        )
    with pytest.raises(FileNotFoundError):
        read_vocabulary(spark, "missing.json", str(tmp_path))
