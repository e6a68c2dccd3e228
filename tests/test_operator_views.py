"""Single-operator views against plain SQL over the same tables."""

import os

import pytest

from adoption_mart.plans import mart_queries as mq
from adoption_mart.plans import operator_views as q
from adoption_mart.plans import repo_queries as rq
from tests.compare import assert_same, duck

CASES = [
    (q.statistics_if_ok, q.STATISTICS_IF_OK_SQL),
    (q.stamped_repo_rows, q.STAMPED_REPO_ROWS_SQL),
    (q.conformed_repo_rows, rq.REPO_SNAPSHOTS_ALL_RUNS_SQL),
    (q.mart_projection, mq.MART_SQL),
    (q.mart_left_join, q.MART_LEFT_JOIN_SQL),
    (q.contributor_count, q.CONTRIBUTOR_COUNT_SQL),
    (q.contributor_commit_sum, q.CONTRIBUTOR_COMMIT_SUM_SQL),
    (q.commits_last_year, q.COMMITS_LAST_YEAR_SQL),
    (q.commits_last_month, q.COMMITS_LAST_MONTH_SQL),
    (q.json_decode, q.JSON_DECODE_SQL),
    (q.json_default_if_absent, q.JSON_DEFAULT_IF_ABSENT_SQL),
    (q.nested_field, q.NESTED_FIELD_SQL),
    (q.as_of_date, q.AS_OF_DATE_SQL),
    (q.date_minus_weeks, q.DATE_MINUS_WEEKS_SQL),
    (q.date_minus_years, q.DATE_MINUS_YEARS_SQL),
    (q.date_between, q.DATE_BETWEEN_SQL),
    (q.array_tail, q.ARRAY_TAIL_SQL),
    (q.count_cast, q.COUNT_CAST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), duck(root), sql)
