"""Token files: whole texts as ids in a compact, quickly decoded binary form.

Ids are replaced by their rank in the corpus, most frequent first, and each
rank takes as few bytes as it needs. The byte counts, two bits each, stand
apart in control bytes, so a reader finds all ranks of a document by table
lookup instead of walking through it.

A folder of token files holds ``ranks`` (``rank``, ``token_id``) and
``documents`` (``doc_id``, ``n_tokens``, ``control``, ``data``), whose part
files follow each other in ascending order of ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoption_mart.llm.encoding import groups, text_encoder
from adoption_mart.llm.running import with_running_total
from adoption_mart.session import store

# For each of the four values that a control byte describes, its bytes beyond the first.
LENGTHS = np.array([[control >> shift & 3 for shift in (0, 2, 4, 6)] for control in range(256)], dtype=np.uint8)
# Which of a value's four bytes are stored, by the same number.
USED = np.tri(4, dtype=bool)
# Texts are packed, counted and read together until they take so many bytes.
GROUP_BYTES = 1 << 22


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's control bytes end, and the place of every value among what they describe."""
    described = np.cumsum((counts + 3) // 4 * 4)
    unused = described - np.cumsum(counts)
    return described // 4, np.arange(counts.sum()) + np.repeat(np.append(0, unused[:-1]), counts)


def cut(data: bytes, ends: np.ndarray) -> list[bytes]:
    """The parts of ``data`` up to each of the ``ends``."""
    ends = ends.tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def pack(texts: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each text's unsigned 32-bit values."""
    if not texts:
        return [], []
    counts, values = np.array(list(map(len, texts))), np.concatenate(texts).astype("<u4", copy=False)
    control_ends, at = places(counts)
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(4 * control_ends[-1], dtype=np.uint8)
    quads[at] = extra
    control = quads[::4] | quads[1::4] << 2 | quads[2::4] << 4 | quads[3::4] << 6
    used = np.append(0, np.cumsum(extra + 1, dtype=np.int64))
    return (cut(control.tobytes(), control_ends),
            cut(values.view(np.uint8)[USED[extra].reshape(-1)].tobytes(), used[np.cumsum(counts)]))


def unpack(controls: Iterable[bytes], data: Iterable[bytes], counts: Iterable[int]) -> np.ndarray:
    """The values that ``pack`` turned into these bytes, one text after the other."""
    counts = np.array(list(counts), dtype=np.int64)
    if not len(counts):
        return np.zeros(0, dtype="<u4")
    lengths = LENGTHS[np.frombuffer(b"".join(controls), dtype=np.uint8)].reshape(-1)[places(counts)[1]]
    values = np.zeros(4 * len(lengths), dtype=np.uint8)
    values[USED[lengths].reshape(-1)] = np.frombuffer(b"".join(data), dtype=np.uint8)
    return values.view("<u4")


def id_type(tokenizer: str, end_id: int) -> str:
    """The smaller of two integer types that holds all ids."""
    return "<u2" if max(len(text_encoder(tokenizer).opens), end_id + 1) <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids, then ``end_id``, as integers of ``id_type``.

    Every task adds one row without ids, whose ``counts`` tell how often it met each id.
    """
    kind = id_type(tokenizer, end_id)
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType()),
                           T.StructField("counts", T.ArrayType(T.LongType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], dtype=kind).tobytes()
        counts, id_column = np.zeros(max(len(encoder.opens), end_id + 1), dtype=np.int64), pa.null()
        for batch in batches:
            found = encoder.encode(batch.column("text").to_pylist())
            for group in groups(found, GROUP_BYTES // 4):
                counts += np.bincount(np.concatenate(group), minlength=len(counts))
            counts[end_id] += len(found)
            id_column = batch.column("doc_id").type
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([ids.astype(kind).tobytes() + end for ids in found], pa.binary()),
                 pa.nulls(len(found), pa.list_(pa.int64()))], ["doc_id", "ids", "counts"])
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, id_column), pa.nulls(1, pa.binary()), pa.array([counts])],
                                             ["doc_id", "ids", "counts"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def token_counts(encoded: DataFrame) -> DataFrame:
    """How often each ``token_id`` occurs in all texts."""
    return (encoded.where(F.col("counts").isNotNull()).select(F.posexplode("counts").alias("token_id", "n"))
            .where(F.col("n") > 0).groupBy("token_id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write token files to the new folder ``path``.

    A null text counts as empty and yields the end id alone. Repeated ids stay
    next to each other; null ids come first.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer, end_id)
    encoded = store(encode_documents(docs, tokenizer, end_id, id_col, text_col), "token-ids", "zstd")
    # One entry per token of the vocabulary at most, however large the corpus.
    ranked = [row.token_id for row in
              token_counts(encoded).orderBy(F.desc("n"), "token_id").select("token_id").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token_id long").coalesce(1) \
        .write.parquet(f"{path}/ranks")
    ranks = np.zeros(max(ranked, default=0) + 1, dtype="<u4")
    ranks[ranked] = np.arange(len(ranked))

    @F.pandas_udf("n_tokens long, control binary, data binary")
    def compact(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group in groups(batch, GROUP_BYTES):
                found = [ranks[np.frombuffer(ids, dtype=kind)] for ids in group]
                rows += zip(map(len, found), *pack(found))
            yield pd.DataFrame(rows, columns=["n_tokens", "control", "data"])

    # Sorted first: to find the ranges, Spark reads the rows twice.
    (encoded.where(F.col("ids").isNotNull()).select("doc_id", "ids")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", compact("ids").alias("packed")).select("doc_id", "packed.*")
     .write.parquet(f"{path}/documents", compression="zstd"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) from token files."""
    ranked = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    tokens = np.array([row.token_id for row in ranked], dtype="<u4")

    @F.pandas_udf("binary")
    def expand(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for counts, controls, data in batches:
            ids, done = [], 0
            for group in groups(data, GROUP_BYTES):
                part = slice(done, done := done + len(group))
                ids += cut(tokens[unpack(controls[part], group, counts[part])].tobytes(), 4 * np.cumsum(counts[part].to_numpy()))
            yield pd.Series(ids, dtype=object)

    return spark.read.parquet(f"{path}/documents").select(
        "doc_id", "n_tokens", expand("n_tokens", "control", "data").alias("ids"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of the token files starts, and a checksum of what they hold.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (ids it has in the files) and ``ids_crc32``.
    """

    @F.pandas_udf("n_tokens long, ids_crc32 long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(ids) // 4 for ids in batch],
                                "ids_crc32": [zlib.crc32(ids) for ids in batch]})

    digests = store(read_token_files(spark, path).select("doc_id", digest("ids").alias("digest"))
                    .select("doc_id", "digest.*"), "token-digests")
    placed = with_running_total(digests, ["doc_id"], "n_tokens", "through")
    return placed.select("doc_id", (F.col("through") - F.col("n_tokens")).alias("start"),
                         "n_tokens", "ids_crc32")
