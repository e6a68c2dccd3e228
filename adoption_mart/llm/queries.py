"""Runnable queries of the text operators over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet, and
applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoption_mart.llm.collocations import collocations
from adoption_mart.llm.decontaminate import benchmark_matches
from adoption_mart.llm.html_text import main_text_column
from adoption_mart.llm.licenses import license_matches
from adoption_mart.llm.mixing import mix_sources
from adoption_mart.llm.quality import classify
from adoption_mart.llm.routed_search import nearest_by_cosine
from adoption_mart.llm.simhash import near_duplicates
from adoption_mart.llm.token_counts import section_token_counts
from adoption_mart.llm.token_files import token_file_index, write_token_files
from adoption_mart.llm.topk import top_k
from adoption_mart.llm.url_filter import judge_urls
from adoption_mart.llm.vector_codes import vector_codes
from adoption_mart.session import work_dir
from adoption_mart.sources.tables import table_path

# Words a mix takes from each source: weights in turn, 150% of all words, no
# document more than twice.
MIX = {"weights": [3, 1, 2], "share": 1.5, "max_repeats": 2}
END_ID = 2
NEIGHBOURS = 5
# One row in so many is a query of the vector search.
QUERY_STEP = 50
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_file(name: str) -> str:
    """A file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, components as whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.col("scale") * x.cast("double"))
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")) | x.isNull())
    vectors = (table(spark, root, "embeddings").withColumn("scale", F.lit(256.0)).where(finite)
               .select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = table(spark, root, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the URL rules on every web page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path, END_ID)
    return token_file_index(spark, path)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_matches(table(spark, root, "documents"))


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, line by line."""
    return section_token_counts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality classifier keeps."""
    return classify(table(spark, root, "documents"), table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    return mix_sources(table(spark, root, "documents"), **MIX).select(
        "doc_id", "size", "source_size", "target", "taken")


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all vectors without odd components, as whole 1024ths."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = table(spark, root, "embeddings").where(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    return vector_codes(vectors)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors found with the largest cosine for every fiftieth vector."""
    vectors = table(spark, root, "embeddings")
    return nearest_by_cosine(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS,
                             vector_col="embedding")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that stick together most, in each language."""
    counts = ["a", "l", "r", "n", "score"]
    return collocations(table(spark, root, "documents")).select("lang", "rank", "phrase", *counts)
