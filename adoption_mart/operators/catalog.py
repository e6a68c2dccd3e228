"""Operators over the library catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adoption_mart.operators.components import connected_components


def tracked_packages(catalog: DataFrame) -> DataFrame:
    """Distinct package names the catalog tracks, as ``pypi_name``.

    Names are kept exactly as written (case and blanks matter)."""
    return (catalog.where(F.col("pypi_package").isNotNull())
            .select(F.col("pypi_package").alias("pypi_name")).distinct())


def package_name_lookup(catalog: DataFrame) -> DataFrame:
    """One row per distinct package: the display ``name`` of the entry with
    the largest ``ord`` (the later entry wins) and the number of entries.

    Unique per package, so attaching names by it never adds or drops rows.
    """
    return (catalog.where(F.col("pypi_package").isNotNull())
            .groupBy("pypi_package")
            .agg(F.max_by("name", "ord").alias("name"),
                 F.count(F.lit(1)).alias("entries")))


def shared_package_entries(catalog: DataFrame) -> DataFrame:
    """Packages listed by two or more entries, with the winning entry."""
    return (catalog.where(F.col("pypi_package").isNotNull())
            .groupBy("pypi_package")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.max("ord").alias("winning_ord"),
                 F.max_by("name", "ord").alias("winning_name"))
            .where(F.col("entries") >= 2))


def orphaned_names(repo_history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names in the repository history that no catalog entry carries
    (exact comparison), with their row count and newest collection time."""
    names = catalog.select("name").where(F.col("name").isNotNull()).distinct()
    return (repo_history.where(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max("collected_at").alias("last_collected_at"))
            .join(names, "name", "left_anti"))


def identity_components(catalog: DataFrame) -> DataFrame:
    """Connected components of catalog entries linked by an equal name, an
    equal package or an equal (owner, repo) pair: ``component_ord`` is the
    smallest ``ord`` an entry reaches, ``component_size`` its entries.

    Each entry is linked to the first one that shares a key with it, so a key
    held by many entries gives no more links than entries.
    """
    keys = (catalog
            .select("ord", F.explode(F.array(
                F.concat(F.lit("n:"), F.col("name")), F.concat(F.lit("p:"), F.col("pypi_package")),
                F.concat(F.lit("r:"), F.to_json(F.struct("github_owner", "github_repo"))),
                F.concat(F.lit("o:"), F.col("ord")))).alias("key"))
            .where(F.col("key").isNotNull()))
    first = keys.groupBy("key").agg(F.min("ord").alias("dst"))
    labels = connected_components(keys.join(first, "key").select(F.col("ord").alias("src"), "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("ord"), F.col("component").alias("component_ord"), "component_size"))
