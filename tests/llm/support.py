"""Small test corpora and pure-Python reference implementations for the corpus operators."""

import os
import re
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    """score n_tokens label size row key sketch set_id text_hash token_ids decoded start
    words document spans host path verdict found shard block width rank row_hash phrase count length
    overlap digest others tree node position leaf witness root""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\nTHREE",
    "one two three",
    "ÉCOLE école\u00a0Straße İstanbul ΟΔΟΣ e\u0301 \x1c\x85\u2028 日本語 😀👍🏽",
    "it's we'LL 12345 ٣½ <|endoftext|> <|ENDOFTEXT|><|startoftext|> <unk> ▁ \x00 a   b  ",
    "la " * 40,
]


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def shingles_of(text, width=5):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    """Add columns that operators must ignore, even though they collide with internal names."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_unicode_texts(seed: int, count: int) -> list[str]:
    """Generate short texts that mix letters, marks, digits, spaces and symbols from many scripts."""
    rng = Random(seed)
    codepoint_ranges = [(0, 0x80)] * 4 + [
        (0x80, 0x530),
        (0x900, 0x970),
        (0x2000, 0x2060),
        (0x1F600, 0x1F640),
    ]
    return [
        "".join(chr(rng.randrange(*rng.choice(codepoint_ranges))) for _ in range(30))
        for _ in range(count)
    ]
