"""Count the BPE tokens in texts without materializing the tokens.

Each word starts as a linked list of one symbol per byte, with its adjacent pairs in a heap. The
lowest-ranked pair is popped and merged until none remain, which takes O(n log n) time even for very
long words. The token count is the number of bytes minus the number of merges.
"""

import json
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowtally.llm.tasks import WordMemo, sliced_udf, text_or_empty

Merges = dict[tuple[int, int], tuple[int, int]]

_NO_SYMBOL = -1


def count_merges(symbols: list[int], merges: Merges) -> int:
    """Count the merges applied to `symbols`. `merges` maps a pair to its rank and merged symbol."""
    get_merge = merges.get
    candidates = map(get_merge, zip(symbols, symbols[1:]))
    heap = [(merge, pos) for pos, merge in enumerate(candidates) if merge]
    heapify(heap)
    # A single sentinel serves as the neighbor of both the first and the last symbol.
    symbols = [*symbols, _NO_SYMBOL]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        merge, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_merge((symbols[pos], symbols[second_pos])) is not merge:
            continue
        n_merges += 1
        symbols[pos] = symbol = merge[1]
        symbols[second_pos] = _NO_SYMBOL
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if merge := get_merge((symbols[left], symbol)):
            heappush(heap, (merge, left))
        if merge := get_merge((symbol, symbols[right])):
            heappush(heap, (merge, pos))
    return n_merges


def _byte_characters() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    if not component:
        return []
    return component[steps_key] if component["type"] == "Sequence" else [component]


def _normalize(text: str, step: dict) -> str:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return unicodedata.normalize(form, text)
        case {"type": "Lowercase"}:
            # Tokenizers lowercase each character independently, without the final-sigma rule.
            return text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return content.join(regex.split(pattern, text))
    raise ValueError(f"unsupported normalizer: {step}")


@dataclass(frozen=True)
class TokenCounter:
    """The tokenizer data needed to count tokens. `final_symbols` encodes a word's last byte."""

    special_strings: list[str]
    normalizers: list[dict]
    word_pattern: str
    symbols: list[int]
    final_symbols: list[int]
    merges: Merges

    def __getstate__(self):
        return {
            name: value for name, value in vars(self).items() if name != "_word_counts"
        }

    @classmethod
    def from_json(cls, content: str) -> "TokenCounter":
        """Parse the `tokenizers` JSON of a byte-level BPE with a regex pre-tokenizer."""
        config = json.loads(content)
        model = config["model"]
        match model, _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
            case {
                "type": "BPE",
                "dropout": None,
                "continuing_subword_prefix": None | "",
            }, [
                {
                    "pattern": {"Regex": word_pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not model.get(
                "ignore_merges"
            ):
                vocab = model["vocab"]
                word_suffix = model["end_of_word_suffix"] or ""
            case _:
                raise ValueError(
                    "not a byte-level BPE over the matches of a split pattern"
                )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            [token["content"] for token in config["added_tokens"]],
            _get_component_steps(config["normalizer"], "normalizers"),
            word_pattern,
            [vocab[char] for char in _byte_characters()],
            [vocab[char + word_suffix] for char in _byte_characters()],
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
        )

    @cached_property
    def _word_counts(self) -> WordMemo:
        byte_symbols = self.symbols
        final_symbols = self.final_symbols
        merges = self.merges

        def count_word_tokens(word: str) -> int:
            word_bytes = word.encode()
            symbols = [byte_symbols[byte] for byte in word_bytes]
            symbols[-1] = final_symbols[word_bytes[-1]]
            return len(symbols) - count_merges(symbols, merges)

        return WordMemo(count_word_tokens)

    def count(self, texts: pa.Array) -> pa.Array:
        longest_first = sorted(self.special_strings, key=len, reverse=True)
        special_pattern = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        find_words = regex.compile(self.word_pattern).findall
        count_word_tokens = self._word_counts.__getitem__

        def count_segment_tokens(segment: str) -> int:
            for step in self.normalizers:
                segment = _normalize(segment, step)
            return sum(map(count_word_tokens, find_words(segment)))

        split_texts = map(special_pattern.split, texts.to_pylist())
        counts = [
            len(segments) - 1 + sum(map(count_segment_tokens, segments))
            for segments in split_texts
        ]
        return pa.array(counts, pa.int64())


def count_tokens(
    documents: DataFrame, counter: TokenCounter, output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace `output_col` with the token count of each row's full `text`.

    A null or blank text has zero tokens. No BOS or EOS token is added, and each special token
    string within a text counts as one token.
    """
    spark = documents.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(counter)
    count_udf = sliced_udf(
        spark, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    return documents.withColumn(output_col, count_udf(text_or_empty()))
