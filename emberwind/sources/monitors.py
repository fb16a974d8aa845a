"""Daily air-monitor files: headerless, pipe-delimited and unquoted, one file per day.

Lines come either from a landing table or from `read_monitor_files`. Both provide `file_path` and
`line` columns and use the same parser.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.functions.dates import parse_compact_date
from emberwind.functions.geo import is_valid_coordinate
from emberwind.functions.logic import any_of, first_match
from emberwind.functions.numbers import to_number
from emberwind.operators.rows import (
    add_column_without_pushdown,
    repartition_for_explode,
)
from emberwind.periods import DateRange
from emberwind.schemas import TEXT, struct_of
from emberwind.storage.files import Folder

# The fields of a line, in file order.
LINE_SCHEMA = struct_of(
    valid_date=TEXT,
    aqsid=TEXT,
    site_name=TEXT,
    parameter_name=TEXT,
    reporting_units=TEXT,
    value=TEXT,
    averaging_period=TEXT,
    data_source=TEXT,
    aqi=TEXT,
    aqi_category=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    full_aqsid=TEXT,
)
# The date inside a line is unreliable, so the file date is used instead.
READING_COLUMNS = ["date", *LINE_SCHEMA.names[1:]]
MISSING_VALUE_MARKERS = ("", "N/A")
FILE_NAME = "daily_data_v2.dat"
FILE_PATH_FORMAT = f"'daily/'yyyy'/'yyyyMMdd'/{FILE_NAME}'"
# Matches the part files that Spark writes in `write_monitor_files`.
PART_FILE_GLOB = "part-*.txt"
MAX_LINES_PER_PART = 250_000

_VALIDATED_NUMERIC_COLUMNS = ("aqi", "latitude", "longitude")


def daily_file_path(day: Column | str) -> Column:
    """Return the path under which a day's file is published."""
    return F.date_format(day, FILE_PATH_FORMAT)


def parse_file_date(path: Column | str) -> Column:
    """Parse a file's date from the yyyyMMdd suffix of its parent directory."""
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return parse_compact_date(F.right(folder, F.lit(8)))


def filter_lines_by_date_ranges(
    lines: DataFrame, date_ranges: Iterable[DateRange]
) -> DataFrame:
    """Keep lines from files in any of the ranges. Paths sort by date, which enables data skipping."""
    path_bounds = (
        [daily_file_path(F.lit(day)) for day in (date_range.first, date_range.last)]
        for date_range in date_ranges
    )
    return lines.filter(
        any_of(
            [
                F.lit(False),
                *(F.col("file_path").between(*bounds) for bounds in path_bounds),
            ]
        )
    )


def get_file_partition_keys(lines: DataFrame) -> list[Column | str]:
    """Return partition keys that group lines by file, splitting large files from a landing table."""
    if "line_id" not in lines.columns:
        return ["file_path"]
    return ["file_path", F.floor(F.col("line_id") / MAX_LINES_PER_PART)]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed `READING_COLUMNS` and an `outcome`: 'accepted' or the rejection reason."""
    parts = F.col("_parts")
    raw_fields = {
        name: F.get(parts, index) for index, name in enumerate(LINE_SCHEMA.names)
    }
    numeric_fields = F.struct(
        *(
            to_number(raw_fields[name]).alias(name)
            for name in _VALIDATED_NUMERIC_COLUMNS
        )
    )
    split_df = add_column_without_pushdown(lines, "_parts", F.split("line", r"\|"))

    fields = {"date": parse_file_date("file_path")}
    for name in READING_COLUMNS[1:]:
        if name in _VALIDATED_NUMERIC_COLUMNS:
            fields[name] = F.col(f"_checked.{name}")
        elif name == "value":
            fields[name] = to_number(raw_fields[name])
        else:
            fields[name] = F.when(
                ~raw_fields[name].isin(*MISSING_VALUE_MARKERS), raw_fields[name]
            )
    rejection_rules = {
        "blank": F.trim("line") == "",
        "too_many_fields": F.size(parts) > len(LINE_SCHEMA),
        "no_aqi": fields["aqi"].isNull(),
        "negative_aqi": fields["aqi"] < 0,
        "bad_position": ~is_valid_coordinate(fields["latitude"], fields["longitude"]),
    }
    return (
        add_column_without_pushdown(split_df, "_checked", numeric_fields)
        .withColumns({**fields, "outcome": first_match(rejection_rules, "accepted")})
        .drop("_parts", "_checked")
    )


def valid_readings(lines: DataFrame) -> DataFrame:
    """Return accepted lines as `READING_COLUMNS`, plus any landing columns such as `line_id`."""
    return (
        parse_lines(lines)
        .filter("outcome = 'accepted'")
        .drop("file_path", "line", "outcome")
    )


def read_monitor_files(
    spark: SparkSession, root: str, file_glob: str = FILE_NAME
) -> DataFrame:
    """Read files matching `file_glob` from directories under `root` whose names end in yyyyMMdd."""
    return _select_dated_lines(
        spark.read.text(root, recursiveFileLookup=True, pathGlobFilter=file_glob)
    )


def read_monitor_days(
    spark: SparkSession, root: str, date_ranges: Collection[DateRange]
) -> DataFrame:
    """Read `<root>/<yyyy>/<yyyyMMdd>` for the given date ranges only, skipping missing days."""
    root_dir = Folder(spark, root)
    years = {
        year
        for date_range in date_ranges
        for year in range(date_range.first.year, date_range.last.year + 1)
    }
    requested_days = {
        f"{day.first:%Y%m%d}"
        for date_range in date_ranges
        for day in date_range.chunks(1)
    }
    folders = [
        f"{root}/{year}/{day}"
        for year in years
        for day in root_dir.names(str(year))
        if day in requested_days
    ]
    return _select_dated_lines(spark.read.text(folders, pathGlobFilter=FILE_NAME))


def _select_dated_lines(raw_df: DataFrame) -> DataFrame:
    canonical_path = daily_file_path(parse_file_date("_metadata.file_path"))
    lines = add_column_without_pushdown(raw_df, "file_path", canonical_path).dropna(
        subset="file_path"
    )
    return lines.select("file_path", F.col("value").alias("line"))


def write_monitor_files(lines: DataFrame, root: str) -> None:
    """Write lines as text files to the new directory `root`, partitioned by file date."""
    partition_formats = {"year": "yyyy", "month": "MM", "day": "yyyyMMdd"}
    (
        repartition_for_explode(lines, get_file_partition_keys(lines))
        .withColumn("date", parse_file_date("file_path"))
        .withColumns(
            {
                name: F.date_format("date", pattern)
                for name, pattern in partition_formats.items()
            }
        )
        .select("line", *partition_formats)
        .write.partitionBy(*partition_formats)
        .text(root)
    )
