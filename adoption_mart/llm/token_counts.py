"""Token counts of the sections of documents.

A document is encoded once, as a whole. Its tokens' places are then matched
with the places of its sections, so the counts add up to the document's own
count, which separately encoded sections would not.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the length of each token in bytes."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def allocate(token_lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens per section, for sections that begin at the bytes ``starts`` and follow each other.

    A token that crosses a boundary goes to the section that holds most of its
    bytes, the earliest of them if several do.
    """
    ends = np.cumsum(token_lengths)
    begins = ends - token_lengths
    first = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, ends, side="left") - 1
    owner = first.copy()
    limits = np.append(starts, ends[-1] if len(ends) else 0)
    for token in np.flatnonzero(last > first):
        sections = np.arange(first[token], last[token] + 1)
        held = (np.minimum(limits[sections + 1], ends[token]) - np.maximum(limits[sections], begins[token]))
        owner[token] = sections[np.argmax(held)]
    return np.bincount(owner, minlength=len(starts))


def section_token_counts(docs: DataFrame, ranks: str, separator: str = "\n", id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Count the tokens of every section of every document.

    Sections end after each ``separator``, which belongs to the section before
    it. Returns ``id_col``, ``section`` (from 0), ``start`` and ``n_bytes`` (its
    place in the UTF-8 text) and ``n_tokens``. A null or empty text has one
    empty section without tokens, so no document is lost. ``ranks`` names the
    encoder's file.
    """
    mark = separator.encode()

    @F.pandas_udf("array<struct<start:long,n_bytes:long,n_tokens:long>>")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, lengths = rank_encoder(ranks)
        for batch in texts:
            found = []
            for text in batch:
                sizes = [len(part) + len(mark) for part in (text or "").encode().split(mark)]
                sizes[-1] -= len(mark)
                if len(sizes) > 1 and not sizes[-1]:
                    sizes.pop()
                starts = np.cumsum([0, *sizes[:-1]])
                tokens = allocate(lengths[encoder.encode_ordinary(text or "")], starts)
                found.append([dict(start=s, n_bytes=b, n_tokens=t)
                              for s, b, t in zip(starts.tolist(), sizes, tokens.tolist())])
            yield pd.Series(found)

    return (docs.select(id_col, F.posexplode(count(text_col)).alias("section", "counted"))
            .select(id_col, "section", "counted.*"))
