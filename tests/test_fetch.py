"""Which calls the fetch job makes, and what it does when some fail."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.sinks.tables import VersionedTable
from adoption_mart.sources import fetch


class Api:
    """Notes every call in a file; made-up answers, 404 for repositories named ``gone``."""

    def __init__(self, folder, down=()):
        self.folder, self.down = str(folder), down

    def get(self, url, run_id):
        with open(os.path.join(self.folder, "calls"), "a") as calls:
            calls.write(json.dumps([run_id, url.split("/repos/")[1]]) + "\n")
        if any(name in url for name in self.down):
            raise ConnectionError("made-up outage")
        if "gone" in url:
            return 404, '{"message": "Not Found"}'
        return 200, "[]" if "/stats/" in url else '{"size": 3}'

    def calls(self):
        with open(os.path.join(self.folder, "calls")) as calls:
            return sorted(tuple(json.loads(line)) for line in calls)


def catalog(spark, repos):
    return spark.createDataFrame([(i, "o", repo) for i, repo in enumerate(repos)],
                                 "ord bigint, github_owner string, github_repo string")


STATS = ["", "/stats/commit_activity", "/stats/contributors"]


def test_statistics_follow_a_found_repository_only(spark, tmp_path):
    api = Api(tmp_path)
    got = fetch.fetch_run(catalog(spark, ["a", "gone", "a"]), api, 7, str(tmp_path / "archive"))
    assert sorted((r.run_id, r.ord, r.endpoint, r.status) for r in got.collect()) == [
        (7, 0, "commit_activity", 200), (7, 0, "contributors", 200), (7, 0, "repo", 200), (7, 1, "repo", 404),
        (7, 2, "commit_activity", 200), (7, 2, "contributors", 200), (7, 2, "repo", 200)]
    assert api.calls() == sorted([(7, f"o/a{s}") for s in STATS] * 2 + [(7, "o/gone")])


def test_only_unanswered_calls_are_repeated(spark, tmp_path):
    entries, archive = catalog(spark, ["a", "b", "c"]), str(tmp_path / "archive")
    with pytest.raises(fetch.RunIncomplete):
        fetch.fetch_run(entries, Api(tmp_path, down=["o/b", "c/stats/contrib"]), 1, archive)
    before = Api(tmp_path).calls()
    assert fetch.fetch_run(entries, Api(tmp_path), 1, archive).count() == 9
    again = Api(tmp_path).calls()
    for call in before:
        again.remove(call)
    assert again == sorted([(1, f"o/b{s}") for s in STATS] + [(1, "o/c/stats/contributors")])


def test_recorded_answers_count_if_usable(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    recorded = spark.createDataFrame(
        [(1, 1, 0, "repo", "u", 200, "{}", t0), (2, 1, 0, "contributors", "u", 202, "{}", t0),
         (3, 1, 0, "commit_activity", "u", 204, None, t0), (4, 1, 1, "repo", "u", 502, "bad gateway", t0),
         (5, 2, 0, "repo", "u", 200, '{"cut', t0), (5, 2, 0, "repo", "u", 200, '{"cut', t0)], schemas.API_RESPONSES)
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    archive = VersionedTable(spark, str(tmp_path / "archive"), schemas.API_RESPONSES)
    final = fetch.fetch_runs(catalog(spark, ["a", "gone"]), runs, Api(tmp_path), archive, recorded, fetch.usable_answer)
    assert Api(tmp_path).calls() == sorted(
        [(1, "o/a/stats/contributors"), (1, "o/gone"), (2, "o/gone")] + [(2, f"o/a{s}") for s in STATS])
    assert {r.response_id for r in final.where("fetched_at < '2025-01-01'").collect()} == {1, 3}
    assert final.count() == 8


def test_recorded_statistics_are_judged_once(spark, tmp_path):
    judged = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def usable(body):
        judged.add(body == "[]")
        return True

    time = dt.datetime(2024, 1, 1)  # answers made up for the test
    recorded = spark.createDataFrame(
        [(3 * i + j, 1, i, endpoint, "url", 200, "[]" if j else "{}", time)
         for i in range(20) for j, endpoint in enumerate(["repo", "contributors", "commit_activity"])],
        "response_id long, run_id long, ord long, endpoint string, url string, status int, body string, fetched_at timestamp")
    archive = VersionedTable(spark, str(tmp_path / "archive"), schemas.API_RESPONSES)
    fetch.fetch_runs(catalog(spark, ["a"] * 20), spark.createDataFrame([(1,)], "run_id long"), Api(tmp_path), archive,
                     recorded, lambda status, body: usable(body))
    assert judged.value == 40


def test_tasks_grow_with_the_calls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fetch, "CALLS_PER_TASK", 2)
    archive = str(tmp_path / "archive")
    fetch.fetch_run(catalog(spark, ["gone"] * 7), Api(tmp_path), 1, archive)
    files = VersionedTable(spark, archive, schemas.API_RESPONSES).read().select(F.input_file_name()).distinct()
    assert files.count() == 4
    assert fetch.fetch_run(catalog(spark, []), Api(tmp_path), 2, archive).count() == 0
