"""Byte-level BPE encoding and decoding through a SentencePiece model.

The model is written straight from a rank file: each vocabulary entry becomes
a piece in which every byte stands as one letter, with its negative rank as
score, so that the pair of lowest rank merges first. The normaliser changes
nothing. Texts are split into pre-tokens, and each is encoded alone.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.chunks import UNICODE_SPACE, ChunkEncoder
from logsieve.llm.common import documents, tokenizer_file

# How the vocabulary splits texts; white space by the Unicode property.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^_\p{L}\p{N}]+|[_]+(?![^_])|[_]+".replace("_", UNICODE_SPACE)
)
# Letters that stand for the bytes 0 to 255.
FIRST_LETTER = 0x100
AS_LETTERS = {b: FIRST_LETTER + b for b in range(256)}

# Field values of the SentencePiece model format.
NORMAL_PIECE, UNKNOWN_PIECE, BPE_MODEL = 1, 2, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def letters(data: bytes) -> str:
    """Bytes with one letter each."""
    return data.decode("latin-1").translate(AS_LETTERS)


def model_from_ranks(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece model whose piece ids are the ranks.

    The format asks for an unknown piece; it follows the vocabulary and is
    never produced, since every single byte is in the vocabulary.
    """
    pieces = [
        _block(1, _block(1, letters(p).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, NORMAL_PIECE))
        for rank, p in enumerate(vocabulary)
    ]
    pieces.append(_block(1, _block(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, UNKNOWN_PIECE)))
    trainer = _number(3, BPE_MODEL) + _number(4, len(pieces))
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, trainer) + _block(3, normalizer)


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file in order of rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: list[bytes]):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model_from_ranks(vocabulary))
        from_letter = {FIRST_LETTER + b: b for b in range(256)}
        pieces = self.model.id_to_piece(list(range(len(vocabulary))))
        self.bytes_of = [p.translate(from_letter).encode("latin-1") for p in pieces]
        self.chunks = ChunkEncoder(self._encode_chunks, keep_space=True)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        split = [PRE_TOKEN.findall(c) for c in chunks]
        ids = iter(self.model.encode([letters(t.encode()) for tokens in split for t in tokens], num_threads=1))
        for tokens in split:
            yield [i for _ in tokens for i in next(ids)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.chunks.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, ranks: str, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of each document, and
    with ``with_decoded`` the bytes that the ids decode to, from the same worker.

    A null or empty text has no ids. Rows stay as they come, repeated ones and
    null ``doc_id`` included; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list(byte_bpe(ranks).encode([t or "" for t in batch.column("text").to_pylist()]))
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if with_decoded:
                columns["decoded"] = pa.array(map(byte_bpe(ranks).decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    fields = "doc_id long, ids binary" + ", decoded binary" * with_decoded
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, fields)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (with ``ids``) plus ``decoded``, the bytes the ids stand for."""

    @F.pandas_udf("binary")
    def decode(ids):
        return ids.map(byte_bpe(ranks).decode)

    return encoded.withColumn("decoded", decode("ids"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = encode_documents(documents(spark, tables_dir), ranks, with_decoded=True)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
