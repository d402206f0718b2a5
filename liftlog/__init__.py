"""liftlog: incremental workout-log analytics on Spark.

Athletes' apps write full-history CSV exports into dated folders. liftlog
lists the landing area, loads every file version once into an append-only
raw table, types and deduplicates the sets, merges what is newer than a
stored per-athlete high-water mark into a bronze table, and rebuilds the
gold tables (per-workout volume, weekly totals, personal records). The mark
moves only after the data-quality checks pass.

Everything is expressed with DataFrame operations over Parquet so that
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
