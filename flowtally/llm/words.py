"""Vectorised word tokenization, offsets and hashing for batches of texts."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Words are separated by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array, stored as flat values and per-row lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def from_position(self, start: int) -> np.ndarray:
        """Return a mask of the values at or after position `start` in their row."""
        mask = np.ones(len(self.values), bool)
        for position in range(start):
            mask[self.offsets[:-1][self.lengths > position] + position] = False
        return mask

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms`, one per value, by row."""
        return np.bincount(self.rows, terms, len(self.lengths)).astype(np.float64)

    def sorted(self) -> "Ragged":
        ordered = Ragged(self.values.copy(), self.lengths)
        for row in ordered.lists():
            row.sort()
        return ordered

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        ordered = self.sorted()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = ordered.values[1:] != ordered.values[:-1]
        is_first[ordered.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@cache
def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


class WordSpans:
    """Maximal runs of bytes matching `word_byte_pattern`, in ASCII-lower-cased texts.

    The texts are concatenated at the offsets in `text_starts`, and `starts` and `ends` are byte
    offsets into that buffer. Text n contains the words from `firsts[n]` up to `firsts[n + 1]`.
    """

    def __init__(self, texts: pa.Array, word_byte_pattern: bytes):
        lowered = pc.ascii_lower(texts).cast(pa.binary())
        self._bytes = b"".join(lowered.to_pylist())
        self.text_starts = np.append(0, np.cumsum(pc.binary_length(lowered).to_numpy()))

        in_word = self.matching(word_byte_pattern)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.text_starts)

        offsets = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        word_bytes = np.compress(in_word, np.frombuffer(self._bytes, np.uint8))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        self.spellings = pa.Array.from_buffers(pa.string(), len(self.starts), buffers)

    def __len__(self) -> int:
        return len(self.starts)

    def matching(self, pattern: bytes) -> np.ndarray:
        """Return a mask of the text bytes that match a character class."""
        return np.frombuffer(self._bytes.translate(_byte_class(pattern)), bool)


def split_words(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> tuple[Ragged, pa.Array]:
    """Return each text's word indices and the vocabulary, lower-casing A-Z before `normalize`."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocab = normalize(encoded.dictionary) if normalize else encoded.dictionary
    is_word = pc.binary_length(vocab).to_numpy() > 0
    codes = encoded.indices.to_numpy()
    return (
        Ragged(codes, pc.list_value_length(tokens).to_numpy()).where(is_word[codes]),
        vocab,
    )


def hash_spellings(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64)


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each word of each text, after lower-casing A-Z."""
    words, vocab = split_words(texts)
    return Ragged(hash_spellings(vocab)[words.values], words.lengths)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit integers in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def hash_words_with_boundaries(texts: pa.Array) -> Ragged:
    """Like `hash_words`, but with a different hash and a boundary marker at both ends of each text.

    Words of typical length are read as a few 64-bit integers, which is faster for repeated passes.
    The marker is the hash of a byte that never occurs in valid UTF-8.
    """
    marked = [b" \xff %b \xff" % text for text in texts.cast(pa.binary()).to_pylist()]
    buffer = b"".join([*marked, b" " * 8]).lower()
    is_space = np.frombuffer(buffer.translate(_byte_class(SPACE.encode())), bool)
    edges = np.flatnonzero(is_space[:-1] != is_space[1:])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]
    u64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def read_u64(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return u64_view[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")

    hashes = _splitmix64_finalize(
        read_u64(starts, sizes) + sizes.view(np.uint64) * _ODD_MULTIPLIER
    )
    long_indices = np.flatnonzero(sizes > 8)
    for offset in (8, 16):
        chunks = read_u64(starts[long_indices] + offset, sizes[long_indices] - offset)
        hashes[long_indices] = _splitmix64_finalize(hashes[long_indices] + chunks)
        long_indices = long_indices[sizes[long_indices] > offset + 8]
    for index in long_indices.tolist():
        hashes[index] = xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + sizes[index]]
        )
    return Ragged(
        hashes, np.diff(starts.searchsorted(np.cumsum([0, *map(len, marked)])))
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each word sequence by one word."""
    return prefix_hashes * _ODD_MULTIPLIER + word_hashes


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words = hash_words(texts)
    remaining = np.repeat(words.lengths, words.lengths) - words.positions
    shingles = words.values.copy()
    for step in range(1, width):
        extended = extend_hashes(shingles[:-step], words.values[step:])
        np.copyto(shingles[:-step], extended, where=remaining[:-step] > step)
    is_valid = (remaining >= width) | (words.positions == 0)
    return Ragged(shingles, words.lengths).where(is_valid).distinct()
