"""Turn a document table into token files for training, stage by stage.

Each stage takes the documents its predecessor kept, and decides on whole
documents. All but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart.llm import queries
from adoption_mart.llm.decontaminate import benchmark_matches
from adoption_mart.llm.mixing import mix_sources, mixed_documents
from adoption_mart.llm.quality import classify
from adoption_mart.llm.simhash import near_duplicates
from adoption_mart.llm.token_files import token_file_index, write_token_files
from adoption_mart.session import store, work_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``rejected``; one without an id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return without(docs, classify(docs, queries.table(spark, root, "labels")).where(~F.col("keep")))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Groups are formed by text alone: documents that share an id are told apart
    by their texts, and one without an id stands for its group if none has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_row", row)
    first = near_duplicates(keyed, id_col="_row").where(F.col("_row") == F.col("component_id")).select("_row")
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without(docs, benchmark_matches(docs, queries.table(spark, root, "benchmark")))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the documents as often as the mix of sources asks for."""
    return mixed_documents(docs, mix_sources(docs, **queries.MIX))


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and list the documents in them."""
    path = work_dir(spark, "token-files")
    write_token_files(docs, queries.tokenizer_file("byte_bpe_50k.json"), path, queries.END_ID)
    return token_file_index(spark, path)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark_items),
    ("source mix", weighted_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``; each one's result is stored."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
