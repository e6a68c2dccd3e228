"""Learned views of the download log: automated-traffic share, forecasts,
anomalies and adoption clusters.

Every model is fitted from aggregates Spark computes in one pass (counts
per feature value, sums for least squares, window statistics per series),
so fitting cost grows with the log only through partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adoption_mart.functions import dates
from adoption_mart.operators.download_series import _daily_with_presence
from adoption_mart.operators.downloads import tracked_aggregate
from adoption_mart.session import shared_root, store

# Client facts used to recognise automated (CI) downloads.
CI_FEATURES = {
    "installer": "details.installer.name",
    "system": "details.system.name",
    "python": "details.python",
    "country": "country_code",
    "file_type": "file.type",
    "tls": "tls_protocol",
}


def ci_profile(log: DataFrame, packages: DataFrame) -> DataFrame:
    """Rows and CI-flagged rows per tracked package and feature tuple (one
    partially aggregated pass over the log; NULL values are a category)."""
    feats = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(name) for name, c in CI_FEATURES.items()]
    rows = log.select(F.col("file.project").alias("pypi_name"), F.col("details.ci").alias("ci"), *feats)
    return tracked_aggregate(rows, packages, list(CI_FEATURES), [
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ci")).alias("pos")])


def fit_ci_model(profile: DataFrame, smoothing: float = 1.0) -> tuple[dict[str, DataFrame], float]:
    """Naive-Bayes log-likelihood ratios of 'marked' per feature value and
    the prior log-odds, from the profile's counts (Laplace smoothing).

    All features are counted in one aggregation over the profile stacked
    as (feature, value) pairs; the per-feature value counts and the totals
    are a handful of scalars."""
    tot = profile.agg(F.sum("pos"), F.sum(F.col("n") - F.col("pos"))).first()
    marked, unmarked = float(tot[0] or 0), float(tot[1] or 0)
    if marked == 0 or unmarked == 0:
        raise ValueError("the log needs both CI-marked and unmarked rows")
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value"))
                      for name in CI_FEATURES])
    per_value = (profile.select(F.inline(pairs), "n", "pos")
                 .groupBy("feature", "value")
                 .agg(F.sum("pos").alias("p"), F.sum(F.col("n") - F.col("pos")).alias("u"))
                 .checkpoint())
    values = dict(per_value.groupBy("feature").count().collect())
    tables = {}
    for name in CI_FEATURES:
        v = values.get(name, 0)
        llr = (F.log((F.col("p") + smoothing) / F.lit(marked + smoothing * v))
               - F.log((F.col("u") + smoothing) / F.lit(unmarked + smoothing * v)))
        tables[name] = (per_value.where(F.col("feature") == name)
                        .select(F.col("value").alias(name), llr.alias(f"llr_{name}")))
    return tables, math.log(marked / unmarked)


def score_tuples(profile: DataFrame, model: tuple[dict[str, DataFrame], float]) -> DataFrame:
    """P(marked | features) for every feature tuple of the profile."""
    tables, prior = model
    tuples = profile.groupBy(*CI_FEATURES).agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    logit: Column = F.lit(prior)
    # The per-value tables are derived data: adaptive execution measures
    # them and broadcasts them when small.
    for name in CI_FEATURES:
        tuples = tuples.join(tables[name], name, "left")
        logit = logit + F.coalesce(F.col(f"llr_{name}"), F.lit(0.0))
    return tuples.select(*CI_FEATURES, "n", "pos", (1 / (1 + F.exp(-logit))).alias("p_flag"))


def ci_share(log: DataFrame, packages: DataFrame) -> DataFrame:
    """Estimated automated share of each tracked package's downloads.

    Rows marked ``ci`` are certain CI traffic; unmarked rows may be CI that
    was not marked. A classifier of 'marked' learns P(marked | x); with
    c = mean score over marked rows (the marking rate of CI traffic), an
    unmarked row is CI with probability (1 - c) / c * p / (1 - p), at most 1
    (positive-unlabelled learning, Elkan and Noto 2008).
    """
    shared_root(log.sparkSession)
    profile = ci_profile(log, packages).checkpoint()
    scored = score_tuples(profile, fit_ci_model(profile)).checkpoint()
    c = scored.select((F.sum(F.col("pos") * F.col("p_flag")) / F.sum("pos")).alias("c")).scalar()
    weight = F.least(F.lit(1.0), (1 - c) / c * F.try_divide(F.col("p_flag"), 1 - F.col("p_flag")))
    tuple_weight = scored.select(*CI_FEATURES, weight.alias("w"))
    per_package = profile.join(tuple_weight, list(CI_FEATURES))
    return (per_package.groupBy("pypi_name")
            .agg(F.sum("n").cast("bigint").alias("downloads"),
                 F.sum("pos").cast("bigint").alias("flagged_ci_downloads"),
                 (F.sum("pos") + F.sum((F.col("n") - F.col("pos")) * F.col("w"))).alias("estimated_ci_downloads"))
            .withColumn("estimated_ci_share", F.col("estimated_ci_downloads") / F.col("downloads")))


def dense_daily(events: DataFrame, packages: DataFrame, start, end) -> DataFrame:
    """Daily counts per tracked package on every date ``start`` .. ``end``
    (zeros filled), for packages with rows."""
    present, daily = _daily_with_presence(events, packages)
    calendar = present.select("pypi_name", F.explode(F.sequence(dates.as_date(start), dates.as_date(end))).alias("day"))
    return (calendar.join(daily, ["pypi_name", "day"], "left")
            .select("pypi_name", "day", F.coalesce("downloads", F.lit(0)).cast("double").alias("y")))


def forecast(events: DataFrame, packages: DataFrame, start, as_of, half_life_days: int = 91,
             horizon_days: int = 28) -> DataFrame:
    """Daily forecast for the ``horizon_days`` after ``as_of``: a linear
    trend fitted by least squares to every date from ``start`` on (sums per
    package, closed form), times a day-of-week factor (mean of that weekday
    over the overall mean), floored at 0. A date weighs half as much as one
    ``half_life_days`` later."""
    end = dates.as_date(as_of)
    hist = (dense_daily(events, packages, start, end).withColumn("t", F.datediff("day", end).cast("double"))
            .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life_days)))
    w, t, y = F.col("w"), F.col("t"), F.col("y")
    fit = hist.groupBy("pypi_name").agg(
        F.sum(w).alias("n"), F.sum(w * t).alias("st"), F.sum(w * y).alias("sy"),
        F.sum(w * t * y).alias("sty"), F.sum(w * t * t).alias("stt"))
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") ** 2)
    fit = fit.select("pypi_name", slope.alias("b"),
                     ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"),
                     (F.col("sy") / F.col("n")).alias("mean"))
    dow = (hist.groupBy("pypi_name", F.dayofweek("day").alias("dow")).agg((F.sum(w * y) / F.sum(w)).alias("dow_mean")))
    future = fit.select("pypi_name", "a", "b", "mean",
                        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("day"))
    return (future.withColumn("dow", F.dayofweek("day"))
            .join(dow, ["pypi_name", "dow"], "left")
            .select("pypi_name", "day",
                    (F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.datediff("day", end))
                     * F.when(F.col("mean") > 0, F.coalesce(F.col("dow_mean"), F.lit(0.0)) / F.col("mean"))
                     .otherwise(F.lit(0.0))).alias("forecast_downloads")))


def anomalies(events: DataFrame, packages: DataFrame, start, end, weeks: int = 8,
              threshold: float = 4.0) -> DataFrame:
    """Days whose count departs from the same weekday of the previous
    ``weeks`` weeks by more than ``threshold`` deviations (the deviation
    is floored by the Poisson scale sqrt(mean) and 1). The first ``weeks``
    weeks have too few before them and are held against those that follow."""
    dense = dense_daily(events, packages, start, end)
    series = Window.partitionBy("pypi_name", F.dayofweek("day")).orderBy("day")
    before, after = series.rowsBetween(-weeks, -1), series.rowsBetween(1, weeks)

    def usual(measure: Column) -> Column:
        return F.when(F.count(F.lit(1)).over(before) == weeks, measure.over(before)).otherwise(measure.over(after))

    stats = dense.select("pypi_name", "day", "y", usual(F.avg("y")).alias("expected"),
                         usual(F.stddev_pop("y")).alias("sd"))
    scale = F.sqrt(F.greatest(F.col("sd") ** 2, F.col("expected"), F.lit(1.0)))
    z = (F.col("y") - F.col("expected")) / scale
    return (stats.select("pypi_name", "day", F.col("y").cast("bigint").alias("downloads"),
                    "expected", z.alias("z_score"))
            .where(F.abs(F.col("z_score")) >= threshold)
            .withColumn("direction", F.when(F.col("z_score") > 0, "spike").otherwise("drop")))


def adoption_features(mart: DataFrame, growth: DataFrame) -> DataFrame:
    """One feature row per library name: stars, yearly commits, yearly
    downloads (largest over tie rows) and download growth."""
    per_name = mart.groupBy("name").agg(
        F.max("stars").alias("stars"), F.max("commits_last_year").alias("commits_last_year"),
        F.max("downloads_last_year").alias("downloads_last_year"), F.max("pypi_name").alias("pypi_name"))
    return (per_name.join(growth, "pypi_name", "left")
            .select("name", "stars", "commits_last_year", "downloads_last_year",
                    F.coalesce(F.col("growth"), F.lit(0.0)).alias("download_growth")))


def cluster_libraries(features: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, object]:
    """K-means over standardised log-scaled features; returns the
    assignments and the fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prepared = features.select(
        "*",
        F.log1p(F.greatest(F.coalesce("stars", F.lit(0)), F.lit(0))).alias("f_stars"),
        F.log1p(F.greatest(F.coalesce("commits_last_year", F.lit(0)), F.lit(0))).alias("f_commits"),
        F.log1p(F.greatest(F.coalesce("downloads_last_year", F.lit(0)), F.lit(0))).alias("f_downloads"),
        (F.signum("download_growth") * F.log1p(F.abs("download_growth"))).alias("f_growth"))
    # Fitting reads the rows many times; they are few, but come from the whole log.
    prepared = store(prepared, "adoption-features")
    n = prepared.count()
    k = max(1, min(k, n))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_stars", "f_commits", "f_downloads", "f_growth"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipeline.fit(prepared)
    out = model.transform(prepared).select(
        "name", F.col("cluster").cast("int"), "stars", "commits_last_year",
        "downloads_last_year", "download_growth", "features")
    return out, model


def forecast_past_runs(events: DataFrame, packages: DataFrame, runs: DataFrame, days: int = 28,
                       lessons: int = 49, caution: float = 30.0) -> DataFrame:
    """For every run and package, the downloads of the ``days`` after the run's date next to a forecast.

    The forecast is a weighted sum of the last ``days`` and of as many before them. Each run learns its
    two weights by least squares over all packages, from up to ``lessons`` earlier
    dates a week apart whose following days had passed by then; ``caution`` draws
    them towards the ``naive`` forecast that nothing changes. Packages without a
    row up to the date are left out.
    """
    _, daily = _daily_with_presence(events, packages)
    ends = runs.agg(F.max("as_of").alias("last")).crossJoin(daily.agg(F.min("day").alias("first")))
    dense = (daily.select("pypi_name").distinct().crossJoin(F.broadcast(ends))
             .select("pypi_name", "first", F.explode(F.sequence("first", F.greatest("first", F.date_add("last", days)))).alias("day"))
             .join(daily, ["pypi_name", "day"], "left"))
    by_day = Window.partitionBy("pypi_name").orderBy("day")

    def downloads(first, last) -> Column:
        return F.coalesce(F.sum("downloads").over(by_day.rowsBetween(first, last)), F.lit(0)).cast("bigint")

    series = store(dense.select(
        "pypi_name", "first", "day", downloads(Window.unboundedPreceding, 0).alias("so_far"),
        downloads(1 - days, 0).alias("recent"), downloads(1 - 2 * days, -days).alias("before"),
        downloads(1, days).alias("following")), "download-periods")

    runs = runs.select("run_id", "as_of")
    earlier = F.transform(F.sequence(F.lit(0), F.lit(lessons - 1)), lambda week: F.date_sub("as_of", days + 7 * week))
    x, z, y = (F.col(name).cast("double") for name in ("recent", "before", "following"))
    # The spread of a count grows with the count.
    weight = 1 / ((x + z) / 2 + 1)
    fit = (runs.select("run_id", F.explode(earlier).alias("day"))
           .join(series.where(F.col("day") >= F.date_add("first", days)), "day").groupBy("run_id")
           .agg((F.sum(weight * x * x) + caution).alias("xx"), F.sum(weight * x * z).alias("xz"),
                (F.sum(weight * z * z) + caution).alias("zz"), (F.sum(weight * x * y) + caution).alias("xy"),
                F.sum(weight * z * y).alias("zy")))
    size = F.expr("xx * zz - xz * xz")
    fit = fit.select("run_id", (F.expr("xy * zz - zy * xz") / size).alias("a"), (F.expr("xx * zy - xz * xy") / size).alias("b"))
    expected = F.coalesce("a", F.lit(1.0)) * x + F.coalesce("b", F.lit(0.0)) * z
    return (runs.join(series, F.col("as_of") == F.col("day")).where(F.col("so_far") > 0).join(fit, "run_id", "left")
            .select("run_id", "pypi_name", F.col("following").alias("actual"), F.col("recent").alias("naive"),
                    F.greatest(F.lit(0.0), F.round(expected, 6)).alias("forecast")))
