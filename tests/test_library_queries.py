"""Libraries over time: small cases by hand, and what must hold on whole tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.operators import libraries
from adoption_mart.operators.snapshots import latest_repo_snapshot
from tests.compare import  spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def with_columns(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_periods_by_hand(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    stars = [5, 5, None, 5, 5]
    rows = [dict(name="a", stars=s, collected_at=d) for s, d in zip(stars, days)]
    history = with_columns(spark, schemas.REPO_STAGING, rows + rows[:1] + [dict(name="a"), dict(collected_at=days[0])])
    found = libraries.validity_periods(history).select("stars", "valid_from", "valid_to")
    assert spark_rows(found) == spark_rows(spark.createDataFrame(
        [(5, days[0], days[2]), (None, days[2], days[3]), (5, days[3], None)], found.schema))


def test_changes_by_hand(spark):
    before = with_columns(spark, schemas.MART, [dict(name="a", stars=1, forks=2), dict(name="a", stars=2, forks=1),
                                                dict(name="b", stars=1), dict(name="c"), dict(name="d", stars=0)])
    after = with_columns(spark, schemas.MART, [dict(name="a", stars=1, forks=1), dict(name="a", stars=2, forks=2),
                                               dict(name="b"), dict(name="c"), dict(name="e"), dict(name="e")])
    found = {r.name: tuple(r)[1:] for r in libraries.mart_changes(before, after).collect()}
    assert found == {"a": ("changed", 2, 2, []), "b": ("changed", 1, 1, ["stars"]),
                     "d": ("removed", 1, 0, None), "e": ("added", 0, 2, None)}
    assert libraries.mart_changes(before, before).count() == 0


def test_correlation_by_hand(spark):
    rows = [(1, s, d, None) for s, d in [(1, 10), (2, 30), (2, 20), (9, 40), (None, 50)]]
    panel = spark.createDataFrame(rows, "run_id long, stars long, downloads_last_year long, forks long")
    for name in set(libraries.PANEL_METRICS) - {"stars", "forks"}:
        panel = panel.withColumn(name, F.lit(7).cast("long"))
    found = {r.metric: (r.libraries, r.correlation) for r in libraries.metric_correlations(panel).collect()}
    # Ranks 1, 2.5, 2.5, 4 against 1, 3, 2, 4.
    assert found["stars"] == (4, pytest.approx(4.5 / (4.5 * 5) ** 0.5))
    assert found["forks"] == (0, None) and found["watchers"] == (5, None)


def test_weeks_may_start_on_any_day(spark):
    """Made-up reports whose weeks start on different days, and downloads on their edges."""
    body = '[{"week": %d, "total": 1}, {"week": %d, "total": 2}, {"total": 3}]'
    monday, thursday = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4, 6)
    week = [int(day.replace(tzinfo=dt.timezone.utc).timestamp()) for day in (monday, thursday)]
    responses = with_columns(spark, schemas.API_RESPONSES, [
        dict(response_id=i, run_id=i, ord=1, endpoint="commit_activity", status=200, body=b)
        for i, b in enumerate([body % tuple(week), body % (week[0], week[0]), "{}"])])
    catalog_ = with_columns(spark, schemas.CATALOG, [dict(ord=1, name="n", pypi_package="p")])
    times = [monday, thursday, monday + dt.timedelta(days=7), thursday + dt.timedelta(days=7), None]
    events = spark.createDataFrame([("p", time) for time in times], "pypi_name string, timestamp timestamp")
    got = libraries.weekly_adoption(responses, catalog_, events)
    assert sorted((r.week_start, r.commits, r.downloads) for r in got.collect()) == [(monday, 2, 2), (thursday, 2, 2)]
