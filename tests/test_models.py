"""Learned views checked by held-out accuracy, brute force and round trips."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import downloads as dl
from adoption_mart.operators import models
from adoption_mart.operators.catalog import tracked_packages
from adoption_mart.plans import models as q
from adoption_mart.sources.tables import Tables


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_ci_classifier_held_out(spark):
    """Trained on part of the log, the score separates marked rows from
    unmarked ones on the rest (area under the ROC curve)."""
    t = Tables(spark, _root("sf0.01"))
    log = t.download_log().withColumn("__h", F.xxhash64("timestamp", "file", "details", "country_code"))
    packages = tracked_packages(t.catalog())
    train = models.ci_profile(log.where(F.col("__h") % 5 != 0), packages)
    test = models.ci_profile(log.where(F.col("__h") % 5 == 0), packages)
    scored = models.score_tuples(test, models.fit_ci_model(train)).toPandas()
    scored = scored.sort_values("p_flag")
    pos, neg = scored["pos"].to_numpy(float), (scored["n"] - scored["pos"]).to_numpy(float)
    # Mann-Whitney AUC over tuples weighted by their row counts.
    neg_below = np.cumsum(neg) - neg
    auc = float((pos * (neg_below + neg / 2)).sum() / (pos.sum() * neg.sum()))
    assert auc > 0.6, auc


def test_ci_share_bounds(spark):
    out = q.ci_traffic_classifier(spark, _root("sf0.01")).toPandas()
    assert len(out) > 0
    assert (out["estimated_ci_downloads"] >= out["flagged_ci_downloads"] - 1e-9).all()
    assert (out["estimated_ci_share"].between(0, 1)).all()


def test_forecast_matches_brute_force(spark):
    root = _root("sf0.01")
    got = q.download_forecast(spark, root).toPandas()
    t = Tables(spark, root)
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS)).toPandas()
    tracked = set(t.catalog().toPandas()["pypi_package"])
    events = events[events["pypi_name"].isin(tracked)]
    as_of = pd.Timestamp("2024-06-30")
    days = pd.date_range("2022-07-01", as_of)
    for name, g in events.groupby("pypi_name"):
        daily = g.dropna(subset=["timestamp"])["timestamp"].dt.normalize().value_counts()
        y = daily.reindex(days, fill_value=0).to_numpy(float)
        tt = (days - as_of).days.to_numpy(float)
        weight = 2 ** (tt / 91)
        b, a = np.polyfit(tt, y, 1, w=np.sqrt(weight))
        mean = np.average(y, weights=weight)
        dow_mean = {day: np.average(y[days.dayofweek == day], weights=weight[days.dayofweek == day]) for day in range(7)}
        mine = got[got.pypi_name == name].sort_values("day")
        assert len(mine) == 28
        for _, row in mine.iterrows():
            d = pd.Timestamp(row["day"])
            want = max(0.0, a + b * (d - as_of).days) * (dow_mean[d.dayofweek] / mean if mean > 0 else 0)
            assert row["forecast_downloads"] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_anomalies_match_brute_force(spark):
    root = _root("sf0.01")
    got = q.download_anomaly_flags(spark, root).toPandas()
    t = Tables(spark, root)
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS)).toPandas()
    tracked = set(t.catalog().toPandas()["pypi_package"])
    events = events[events["pypi_name"].isin(tracked)]
    days = pd.date_range("2022-07-01", "2024-06-30")
    want = set()
    for name, g in events.groupby("pypi_name"):
        y = g.dropna(subset=["timestamp"])["timestamp"].dt.normalize().value_counts().reindex(days, fill_value=0)
        for dow in range(7):
            s = y[y.index.dayofweek == dow].astype(float)
            prev, following = s.shift(1).rolling(8), s[::-1].shift(1).rolling(8)
            mean = prev.mean().fillna(following.mean())
            sd = prev.std(ddof=0).fillna(following.std(ddof=0))
            scale = np.sqrt(np.maximum(np.maximum(sd ** 2, mean), 1.0))
            z = (s - mean) / scale
            for day, zv in z.items():
                if not np.isnan(zv) and abs(zv) >= 4.0:
                    want.add((name, day.date()))
    assert {(r.pypi_name, r.day) for r in got.itertuples()} == want


def test_clusters_round_trip(spark):
    root = _root("sf0.01")
    t = Tables(spark, root)
    from adoption_mart.operators import snapshots
    from adoption_mart.operators.download_series import year_over_year
    mart = snapshots.build_mart(t.repo_history(), t.download_history())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    packages = mart.select("pypi_name").where(F.col("pypi_name").isNotNull()).distinct()
    growth = year_over_year(events, packages, "2024-06-30").select("pypi_name", "growth")
    out, model = models.cluster_libraries(models.adoption_features(mart, growth), k=3)
    rows = out.toPandas()
    centers = np.array(model.stages[-1].clusterCenters())
    for _, r in rows.iterrows():
        v = np.array(r["features"].toArray())
        assert int(np.argmin(((centers - v) ** 2).sum(axis=1))) == r["cluster"]
    names = {r[0] for r in mart.select("name").distinct().collect()}
    assert set(rows["name"]) == names


def test_forecast_held_out_accuracy(spark):
    """Fitted up to 2024-05-31, the four-week forecast of June is close to
    what happened and no worse than repeating the last four weeks."""
    from adoption_mart.plans import series_queries as sq
    root = _root("sf0.01")
    fc = (q.download_forecast(spark, root, as_of="2024-05-31")
          .groupBy("pypi_name").agg(F.sum("forecast_downloads").alias("f")))
    daily = sq.download_daily_counts(spark, root)
    actual = (daily.where(F.col("day").between("2024-06-01", "2024-06-28"))
              .groupBy("pypi_name").agg(F.sum("downloads").alias("a")))
    naive = (daily.where(F.col("day").between("2024-05-04", "2024-05-31"))
             .groupBy("pypi_name").agg(F.sum("downloads").alias("n")))
    j = fc.join(actual, "pypi_name").join(naive, "pypi_name").where("a >= 100").toPandas()
    assert len(j) > 0
    err = ((j.f - j.a).abs() / j.a).median()
    naive_err = ((j.n - j.a).abs() / j.a).median()
    assert err < 0.2
    assert err <= naive_err * 1.25


def test_past_forecasts_learn_from_the_past_and_beat_the_naive_one(spark):
    t = Tables(spark, _root("sf0.1"))
    packages = tracked_packages(t.catalog())
    events = dl.download_events(t.download_log(schemas.DOWNLOAD_LOG_COUNTS))
    found = q.download_forecast_backtest(spark, _root("sf0.1")).toPandas()
    assert found["pypi_name"].nunique() >= 50 and (found["forecast"] >= 0).all()
    error, naive = ((found[c] - found["actual"]).abs().sum() for c in ("forecast", "naive"))
    assert error < 0.95 * naive
    # Without the log after a run's date its forecasts stay the same.
    run = t.runs().where("run_id = 12")
    as_of = run.first().as_of
    past = models.forecast_past_runs(events.where(F.to_date("timestamp") <= F.lit(as_of)), packages, run).toPandas()
    both = past.merge(found[found["run_id"] == 12], on="pypi_name", suffixes=("", "_whole"), how="outer")
    assert np.allclose(both["forecast"], both["forecast_whole"]) and (both["naive"] == both["naive_whole"]).all()
    assert (past["actual"] == 0).all()
    log = events.where(F.col("timestamp").isNotNull()).toPandas()
    day = pd.to_datetime(log["timestamp"]).dt.normalize() - pd.Timestamp(as_of)
    following = log[(day.dt.days >= 1) & (day.dt.days <= 28)].groupby("pypi_name").size()
    assert (both["actual_whole"] == following.reindex(both["pypi_name"]).fillna(0).to_numpy()).all()
