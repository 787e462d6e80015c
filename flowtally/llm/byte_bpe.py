"""Byte-level BPE using a SentencePiece model built directly from a rank table, without training.

Each byte maps to one character, each token is a piece scored with its negated rank, and
normalisation is disabled. SentencePiece merges the highest-scoring pair first, taking the leftmost
on ties, which is equivalent to merging by rank.
"""

import base64
import struct
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from flowtally.llm.tasks import WordMemo, sliced_udf, text_or_empty
from flowtally.llm.words import Ragged

# Pre-tokenisation pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to characters starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_LETTERS = [chr(0x100 + byte) for byte in range(256)]

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def _bytes_to_letters(content: bytes) -> str:
    return content.decode("latin-1").translate(_BYTE_LETTERS)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a BPE model with one piece per token, in order, followed by the unknown piece."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_letters(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _BPE_MODEL)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
    )


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary whose ranks are also its token ids. It must have a token for every byte."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    @classmethod
    def from_rank_file(cls, content: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Parse a rank file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(str.split, content.splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _packed_ids(self) -> WordMemo:
        """Cache mapping each pre-token to its token ids, packed as 32-bit integers."""
        ranks = self.ranks
        rank_by_piece = list(self.ranks.values())
        model = SentencePieceProcessor(model_proto=sentencepiece_model(ranks))

        def encode(pre_token: str) -> bytes:
            content = pre_token.encode()
            if content in ranks:
                return array("i", [ranks[content]]).tobytes()
            pieces = model.encode(_bytes_to_letters(content))
            return array("i", [rank_by_piece[piece] for piece in pieces]).tobytes()

        return WordMemo(encode)

    @cached_property
    def _tokens_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokenize = regex.compile(self.pattern).findall
        get_packed_ids = self._packed_ids.__getitem__
        packed = [
            b"".join(map(get_packed_ids, pre_tokenize(text)))
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return Ragged(
            ids, np.fromiter(map(len, packed), int) // ids.itemsize
        ).to_arrow()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        tokens_by_id = self._tokens_by_id
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens_by_id)))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        tokens = tokens_by_id.take(pc.if_else(in_range, ids, None))
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")


def encode_texts(
    documents: DataFrame, vocabulary: ByteBpe, output_col: str = "token_ids"
) -> DataFrame:
    """Encode each row's full `text` as token ids in `output_col`, replacing it if it exists.

    Null or empty text yields no tokens. Special token strings are treated as ordinary text.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    encode_udf = sliced_udf(
        spark, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
    )
    return documents.withColumn(output_col, encode_udf(text_or_empty()))


def decode_ids(
    df: DataFrame,
    vocabulary: ByteBpe,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in `ids_col` to bytes in `output_col`, replacing it if it exists.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    decode_udf = sliced_udf(
        spark, lambda id_lists: broadcast_vocab.value.decode(id_lists), "binary"
    )
    return df.withColumn(output_col, decode_udf(ids_col))


def encode_and_decode(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add `token_ids` and their round-trip `decoded` bytes, using one Python worker per task.

    Existing columns with either name are replaced.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], ["ids", "bytes"]
        )

    round_trip_udf = sliced_udf(
        spark, round_trip, "struct<ids: array<int>, bytes: binary>"
    )
    output_columns = {"token_ids": col("decoded.ids"), "decoded": col("decoded.bytes")}
    return documents.withColumn("decoded", round_trip_udf(text_or_empty())).withColumns(
        output_columns
    )
