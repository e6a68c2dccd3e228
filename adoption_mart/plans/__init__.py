"""Runnable queries and jobs over a data folder of the project's tables.

Each public function takes ``(spark, root)`` where ``root`` is the folder
holding ``<table>.parquet`` files, plus keyword parameters with defaults.
Constants ending in ``_SQL`` state the same result in plain SQL over the
tables registered as views under their names; the tests compare them.
"""

import datetime as dt

# Date of the last collection run recorded in the bundled tables; the
# download windows end here unless a caller passes another ``as_of``.
DEFAULT_AS_OF = dt.date(2024, 6, 30)
