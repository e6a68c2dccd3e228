"""Library-adoption analytics on Spark.

Counts package downloads from a large download log, reduces recorded
repository-host API responses to repository snapshots, keeps both as
append-only staging histories and publishes a combined adoption mart.
Every job is a DataFrame plan; Catalyst and adaptive execution choose the
physical strategy.
"""

__version__ = "0.1.0"
