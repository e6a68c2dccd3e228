"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Every fingerprint is sent to all variants of itself within half the allowed
distance. Two fingerprints within that distance meet at a variant halfway
between them, so an ordinary shuffle on the variants finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.operators.components import connected_components
from adoption_mart.session import store

BITS = 64
HASH_SEED = 42
# Hashes held at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    Words are parted by ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle counts as one shingle; one without words has
    fingerprint 0. The 64 bits are returned as a signed integer.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    parts = zip(*(islice(words, i, None) for i in range(shingle_words))) if n > 1 else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(HASH_SEED))
    ones = np.zeros(BITS, dtype=np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), dtype=np.uint64)):
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row (``id_col``, ``fingerprint`` long) per row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.select(id_col, simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints up to ``max_bits`` apart.

    ``prints`` holds each ``fingerprint`` once. Fingerprints that meet at a
    variant are linked to the smallest one near it rather than to each other:
    a variant has few neighbours, and the links reach the same fingerprints.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = [sum(1 << bit for bit in bits) for size in range(far + 1)
             for bits in combinations(range(BITS), size)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    variants = (prints.select("fingerprint", F.explode(F.lit(signed)).alias("mask"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))
    hub = F.min(F.when(distance <= near, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.select("fingerprint", hub.alias("hub"))
            .where(F.col("hub") != F.col("fingerprint")).distinct()
            .where(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
            .select(F.col("fingerprint").alias("src"), F.col("hub").alias("dst")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over such links,
    its own included. Documents without words, null texts among them, share
    fingerprint 0 and are linked like any other. A null id is never the
    smallest; a group with no other id has a null ``component_id``.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Copies share a fingerprint, so each group of them counts once from here on.
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    linked = connected_components(near_fingerprints(classes, max_bits))
    linked = linked.withColumnRenamed("node", "fingerprint").join(classes, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    lowest = linked.join(lowest, "component").select("fingerprint", "lowest")
    groups = (classes.join(lowest, "fingerprint", "left")
              .select("fingerprint", F.coalesce("lowest", "first").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select(id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
