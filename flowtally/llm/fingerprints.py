"""Document fingerprints that keep every shingle hash in a fixed fraction of the hash range.

Unlike a fixed-size sketch, these sketches grow with the text, and all texts sample the same
shingles. They can therefore estimate the containment of a short text in a very long one, and the
sketch of a collection is the union of its members' sketches (Broder, "On the Resemblance and
Containment of Documents", 1997; Irber et al., FracMinHash, 2022). Only the DataFrame API is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from flowtally.llm.words import WORD

SKETCH_FRACTION = 0.125

_MAX_HASH = 2**63 - 1


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per array element."""
    return transform(array(value), func)[0]


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    """Return the sorted, distinct hashes in the lowest `fraction` of the hash range."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be in (0, 1]")
    cutoff = int(fraction * 2**63) - 1
    return sort_array(array_distinct(F.filter(hashes, lambda value: value <= cutoff)))


def _word_hashes(text: str | Column) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _build_sketch(word_hashes: Column, fraction: float, width: int) -> Column:
    starts = sequence(lit(1), greatest(size(word_hashes) - width + 1, lit(1)))
    shingle_hashes = transform(
        starts,
        lambda start: xxhash64(F.slice(word_hashes, start, width)).bitwiseAND(
            _MAX_HASH
        ),
    )
    return _sample_hashes(
        when(size(word_hashes) > 0, shingle_hashes).otherwise(word_hashes), fraction
    )


def sketch(
    text: str | Column, fraction: float = SKETCH_FRACTION, width: int = 5
) -> Column:
    """Return the sorted, sampled hashes of the full text's lower-cased `width`-word shingles.

    A text with fewer words forms one shingle, and null or blank text has none. A short text may
    have an empty sketch, which carries no information about similarity.
    """
    return _bind_once(
        _word_hashes(text),
        lambda word_hashes: _build_sketch(word_hashes, fraction, width),
    )


def fingerprint(
    text: str | Column, fraction: float = SKETCH_FRACTION, width: int = 5
) -> Column:
    """Return a text's `sketch` and a `digest` of all its words, which distinguishes short texts."""

    def build_fingerprint(word_hashes: Column) -> Column:
        sampled_hashes = _build_sketch(word_hashes, fraction, width)
        return struct(
            xxhash64(word_hashes).alias("digest"), sampled_hashes.alias("sketch")
        )

    return _bind_once(_word_hashes(text), build_fingerprint)


def with_sketch(
    documents: DataFrame,
    output: str = "sketch",
    fraction: float = SKETCH_FRACTION,
    width: int = 5,
) -> DataFrame:
    """Add the `sketch` of every row's `text`, replacing any column named `output`."""
    return documents.withColumn(output, sketch("text", fraction, width))


def merge(
    left: str | Column, right: str | Column, fraction: float = SKETCH_FRACTION
) -> Column:
    """Return the union of two sketches, downsampled if `fraction` is smaller than theirs."""
    return _sample_hashes(concat(left, right), fraction)


def containment(query: str | Column, reference: str | Column) -> Column:
    """Estimate the fraction of `query` shingles in `reference`; null if `query` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def resemblance(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity of two texts; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def fingerprint_similarity(query: Column, reference: Column) -> Column:
    """Return 1 if the digests match, otherwise the sketch `containment`, or 0 if that is null."""
    estimate = coalesce(containment(query.sketch, reference.sketch), lit(0.0))
    return when(query.digest == reference.digest, 1.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string: 16 hex digits for the digest, then 16 for each hash."""
    hashes = array_prepend(fingerprint.sketch, fingerprint.digest)
    hex_strings = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_strings, ""))
