"""URLs of the repository-host API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_API_BASE = "https://api.repohost.test"

# Endpoint name and the suffix appended to the repository URL.
ENDPOINT_SUFFIXES = [
    ("repo", ""),
    ("contributors", "/stats/contributors"),
    ("commit_activity", "/stats/commit_activity"),
]


def repo_url(owner: Column, repo: Column, base: str = DEFAULT_API_BASE) -> Column:
    """``<base>/repos/<owner>/<repo>``; owner and repo are used verbatim."""
    return F.concat(F.lit(base.rstrip("/") + "/repos/"), owner, F.lit("/"), repo)


def endpoint_url(owner: Column, repo: Column, suffix: str,
                 base: str = DEFAULT_API_BASE) -> Column:
    return F.concat(repo_url(owner, repo, base), F.lit(suffix))
