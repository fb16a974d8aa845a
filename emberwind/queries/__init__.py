"""Query entry points: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the input tables. Date-dependent queries take `run_date`. Queries that write
output take `target`, the warehouse directory, which defaults to a new scratch directory.

Each query group is a package. Its `.sql` files are reference implementations in DuckDB SQL,
written for clarity rather than scale; see `catalog.load_sql`.
"""

from datetime import date

# A fixed default keeps ad hoc results reproducible. Scheduled jobs always pass their run date.
DEFAULT_RUN_DATE = date(2025, 9, 15)

QUERY_GROUPS = (
    "feeds",
    "loads",
    "matching",
    "forecasts",
    "marts",
    "health",
    "trends",
    "streams",
    "models",
)
