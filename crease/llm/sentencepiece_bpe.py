"""Byte-level BPE by a sentencepiece model that is built from a rank file.

The model's pieces are the rank file's tokens with a printable character for each byte.
A piece's score is its negative rank, so the library merges in rank order; nothing is
normalised.  Decoding maps pieces back to bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.pretokens import Encoder, byte_signs, pattern_classes, read_ranks, text_runs
from crease.sources.tables import read_table


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    from sentencepiece import sentencepiece_model_pb2 as schema

    signs = byte_signs()
    model = schema.ModelProto()
    model.trainer_spec.model_type = schema.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    for name in ("bos_id", "eos_id", "pad_id"):
        setattr(model.trainer_spec, name, -1)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        piece = model.pieces.add()
        piece.piece = token.decode("latin-1").translate(signs)
        piece.score = -rank
    # The library asks for one unknown piece; every byte has a piece, so it never occurs.
    unknown = model.pieces.add()
    unknown.piece, unknown.score, unknown.type = "<unk>", 0.0, schema.ModelProto.SentencePiece.UNKNOWN
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes runs of texts with a model from :func:`build_model`."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        signs = byte_signs()
        codes = {ord(sign): byte for byte, sign in signs.items()}
        self.tokens = [
            processor.id_to_piece(k).translate(codes).encode("latin-1") for k in range(processor.get_piece_size() - 1)
        ]

        def encode_pieces(pieces: list[str]) -> list[list[int]]:
            return processor.encode([p.encode().decode("latin-1").translate(signs) for p in pieces], num_threads=1)

        self.encoder = Encoder(pattern_classes, encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, end to end, and the offsets of each text's own."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def cached_model(model: bytes) -> ByteBpe:
    """One codec per worker process, so that its cache outlives a task."""
    return ByteBpe(model)


def encode_documents(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids``, little-endian 32-bit integers end to end.

    A null or empty text has no ids.  A null or repeated ``doc_id`` keeps its rows.
    Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(build_model(tokens))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = cached_model(model.value)
        for batch in batches:
            done = 0
            for texts in text_runs(batch["text"]):
                ids, bounds = codec.encode(texts)
                data = [ids[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                rows = batch["doc_id"].slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([rows, pa.array(data, pa.binary())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The inverse of :func:`encode_documents`: adds ``decoded``, the bytes that the ids stand for.

    Null ids decode to no bytes.
    """
    model = encoded.sparkSession.sparkContext.broadcast(build_model(tokens))

    @F.pandas_udf("binary")
    def decode(ids):
        codec = cached_model(model.value)
        return ids.map(lambda data: codec.decode(np.frombuffer(data or b"", "<u4")))

    return encoded.withColumn("decoded", decode("ids"))


def decimal_digest(ids):
    """Lower-case hex SHA-256 of the ids in decimal, joined by a space."""
    import hashlib

    numbers = [str(k) for k in range(1 << 16)]

    def digest(data: bytes) -> str:
        values = np.frombuffer(data or b"", "<u4").tolist()
        return hashlib.sha256(
            " ".join([numbers[v] if v < len(numbers) else str(v) for v in values]).encode()
        ).hexdigest()

    return ids.map(digest)


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokens = read_ranks(file.read())
    decoded = decode_documents(encode_documents(read_table(spark, root, "documents"), tokens), tokens)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.pandas_udf(decimal_digest, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
