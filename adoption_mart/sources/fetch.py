"""Fetch repository statistics from the repository-host REST API.

A collection run calls the repository endpoint for every catalog entry and,
after a 200, its contributor and weekly commit-activity endpoints. Calls are side
effects inside a lazy plan, so every answer is written to an archive before
anything reads it, and no later stage reaches the live API. Only calls without
a finished answer are made: a run that was interrupted is completed by running it
again.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import os
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adoption_mart import schemas
from adoption_mart.functions import json as J
from adoption_mart.functions import urls
from adoption_mart.session import store
from adoption_mart.sinks.tables import VersionedTable

log = logging.getLogger(__name__)

RESPONSE_COLUMNS = schemas.API_RESPONSES.fieldNames()
CALL = ["run_id", "ord", "endpoint"]
# Calls that one task makes: what a lost task has to repeat.
CALLS_PER_TASK = 50
ANSWERS = "run_id bigint, ord bigint, endpoint string, url string, status int, body string, fetched_at timestamp"


class RunIncomplete(RuntimeError):
    """Some calls of a run got no answer; those that did are archived."""


class Transport(Protocol):
    """Anything that answers ``get(url, run_id) -> (status, body)``."""

    def get(self, url: str, run_id: int) -> tuple[int, str | None]:
        ...


class HttpTransport:
    """HTTPS GET with a bearer token and a timeout.

    The token is read on the executor from the environment variable named
    by ``token_env`` (set it with ``spark.executorEnv.<name>``), so it never
    travels in a column or in the plan. An HTTP error status is an answer;
    a failed connection raises, and the call stays open.
    """

    def __init__(self, token_env: str = "REPOHOST_TOKEN", timeout: float = 30.0):
        self.token_env = token_env
        self.timeout = timeout

    def get(self, url: str, run_id: int) -> tuple[int, str | None]:
        headers = {"Accept": "application/json", "User-Agent": "adoption-mart"}
        token = os.environ.get(self.token_env)
        if token:
            headers["Authorization"] = f"token {token}"
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _ship_with_tasks(obj) -> None:
    """Send the code of ``obj``'s class with each task, so a transport
    defined in a script, notebook or uninstalled package still runs on
    executors that cannot import it."""
    module = sys.modules.get(type(obj).__module__)
    if module is not None and module.__name__ not in ("builtins", "__main__"):
        cloudpickle.register_pickle_by_value(module)


def _make_calls(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for calls in batches:
            answers = []
            for call in calls.itertuples(index=False):
                try:
                    status, body = transport.get(call.url, call.run_id)
                except Exception as error:  # the call stays open; the task's other answers are kept
                    log.warning("no answer from %s: %s", call.url, error)
                    continue
                answers.append((*call, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(answers, columns=[*calls.columns, "status", "body", "fetched_at"])
    return make


def needed_calls(catalog: DataFrame, runs: DataFrame, base: str = urls.DEFAULT_API_BASE) -> DataFrame:
    """All three calls of every catalog entry in every run of ``runs``."""
    owner, repo = F.col("github_owner"), F.col("github_repo")
    calls = F.array(*[F.struct(F.lit(endpoint).alias("endpoint"), urls.endpoint_url(owner, repo, suffix, base).alias("url"))
                      for endpoint, suffix in urls.ENDPOINT_SUFFIXES])
    run_ids = F.array(*[F.lit(row.run_id).cast("bigint") for row in runs.select("run_id").distinct().collect()])
    return (catalog.select("ord", F.explode(run_ids).alias("run_id"), calls.alias("calls"))
            .select("run_id", "ord", F.inline("calls")))


def answered(status: Column, body: Column) -> Column:
    """Any answer finishes a call."""
    return F.lit(True)


def usable_answer(status: Column, body: Column) -> Column:
    """Whether a call need not be repeated: the repository is gone, the
    statistic is empty, or the body is a JSON object or array."""
    return status.isin(204, 404) | ((status == 200) & (J.shape(body) != "none"))


def final_answers(answers: DataFrame, finished=answered) -> DataFrame:
    """The answer that counts of every call: the newest finished one, else the newest."""
    rank = F.struct(finished(F.col("status"), F.col("body")).alias("finished"), "fetched_at", "response_id")
    ranked = answers.withColumn("_rank", rank)
    best = ranked.groupBy(*CALL).agg(F.max("_rank").alias("_rank"))
    return ranked.join(best, [*CALL, "_rank"], "left_semi").drop("_rank")


def fetch_runs(catalog: DataFrame, runs: DataFrame, transport: Transport, archive: VersionedTable,
               recorded: DataFrame | None = None, finished=answered, base: str = urls.DEFAULT_API_BASE) -> DataFrame:
    """Make every call that ``runs`` still need, and return the answers that count.

    ``finished(status, body)`` tells whether an answer need not be asked for
    again, be it archived or ``recorded`` elsewhere before. Each call is made once:
    repositories first, then the statistics of those that returned 200. Raises
    :class:`RunIncomplete` if a call got no answer; run again to repeat only such calls.
    """
    needed = needed_calls(catalog, runs, base)
    _ship_with_tasks(transport)

    def known() -> DataFrame:
        stored = archive.read()
        return stored if recorded is None else stored.unionByName(recorded.select(*RESPONSE_COLUMNS))

    missing = 0
    is_repo = F.col("endpoint") == "repo"
    for statistics in (False, True):
        asked = is_repo != F.lit(statistics)
        calls = needed.where(asked)
        if statistics:
            found = final_answers(known().where(is_repo), finished).where(F.col("status") == 200)
            calls = calls.join(found.select("run_id", "ord"), ["run_id", "ord"], "left_semi")
        done = known().where(asked & finished(F.col("status"), F.col("body")))
        # Calls this job or an interrupted one made are archived, and not made again whatever they returned.
        done = done.select(*CALL).unionAll(archive.read().select(*CALL)).distinct()
        # Stored, so that the recorded answers are judged once and not again for every use of the list.
        calls = store(calls.join(done, CALL, "left_anti").select(*CALL, "url"), "open-calls")
        open_ = calls.count()
        if open_ == 0:
            continue
        made = (calls.repartition(math.ceil(open_ / CALLS_PER_TASK)).mapInPandas(_make_calls(transport), ANSWERS)
                .withColumn("response_id", F.xxhash64(*CALL)))
        missing += open_ - archive.append(made).rows_written
    if missing:
        raise RunIncomplete(f"{missing} calls got no answer")
    return final_answers(known(), finished)


def fetch_run(catalog: DataFrame, transport: Transport, run_id: int, archive_root: str,
              base: str = urls.DEFAULT_API_BASE) -> DataFrame:
    """Fetch one run, or what is missing of it, and return its stored responses."""
    spark = catalog.sparkSession
    archive = VersionedTable(spark, archive_root, schemas.API_RESPONSES)
    run = spark.createDataFrame([(run_id,)], "run_id bigint")
    return fetch_runs(catalog, run, transport, archive, base=base).where(F.col("run_id") == run_id)
