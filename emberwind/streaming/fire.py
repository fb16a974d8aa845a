"""Streaming jobs for paginated fire data. Each takes a stream and warehouse and returns a writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from emberwind.operators.picking import last_per_group
from emberwind.operators.rows import union_all
from emberwind.plans import fire_daily
from emberwind.plans.fire_tracking import extract_fire_observations
from emberwind.schemas import CITY_DAY_KEY, FIRE_DAILY, FIRE_KEY, PAGE_KEY
from emberwind.sources.deliveries import HTTP_OK
from emberwind.storage.scratch import staged
from emberwind.storage.table import Table
from emberwind.storage.warehouse import Warehouse
from emberwind.streaming.sinks import (
    append_to_auxiliary_table,
    create_upsert_writer,
    create_idempotent_writer,
)
from emberwind.streaming.state import buffer_pages_until_complete, track_running_min_max

_REQUEST_KEY = [*CITY_DAY_KEY, "fetched_at", "request_id"]


def upsert_days(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the totals from each city-day's latest complete request into `fire_daily`.

    Multi-page requests are buffered in the state store until all pages arrive. After that, only
    their totals are retained, in `live_fire_requests`. This log is used to select each day's
    request and to fall back to another if an unexpected page shows the selected one is incomplete.
    """
    is_single_page = F.expr("page_offset = 0 AND is_good AND NOT has_more")
    incoming_pages = fire_daily.timely_pages(pages).withColumns(
        {
            "is_ready": is_single_page,
            "features": F.when(is_single_page, F.col("features")),
        }
    )
    # Most requests have a single page. Prefilter on the raw body to avoid parsing those twice.
    is_single_page_raw = F.expr(
        f"page_offset = 0 AND status = {HTTP_OK} AND NOT contains(body, 'true')"
    )
    pages_to_buffer = fire_daily.timely_pages(
        pages.filter(~is_single_page_raw.eqNullSafe(True))
    ).filter(~is_single_page)
    completed_pages = buffer_pages_until_complete(pages_to_buffer).withColumn(
        "is_ready", F.lit(True)
    )

    def process_batch(table: Table, batch_df: DataFrame) -> None:
        request_log = warehouse.table("live_fire_requests")
        append_to_auxiliary_table(
            request_log, table, _build_request_log_entries(batch_df)
        )
        # This side needs its own shuffle for the join to be able to split a skewed city-day.
        affected_keys = (
            batch_df.selectExpr("city", "request_date AS date")
            .distinct()
            .hint("rebalance")
        )
        log_entries = request_log.read(request_log.periods_of(affected_keys)).join(
            affected_keys, CITY_DAY_KEY, "left_semi"
        )
        with staged(_get_latest_daily_totals(log_entries)) as daily_totals:
            table.revise(daily_totals)

    return create_idempotent_writer(
        incoming_pages.unionByName(completed_pages),
        warehouse.table("fire_daily"),
        process_batch,
    )


def track_fires(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each fire's timeliness flag and maximum on-time acreage into `live_fires`.

    State never expires, so a fire is matched however late it reappears. Unchanged fires are skipped.
    """
    is_timely = F.col("is_timely")
    max_columns = {
        "is_timely": is_timely,
        "timely_acres": F.when(is_timely, F.col("acres")),
    }
    fires = track_running_min_max(
        extract_fire_observations(pages), FIRE_KEY, greatest=max_columns
    )
    return create_upsert_writer(fires, warehouse.table("live_fires"))


def announce_fires(pages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each fire to `live_new_fires` once, on its first timely observation.

    Timeliness is based on fetch time, so the page itself can arrive arbitrarily late.
    """
    new_fires = (
        extract_fire_observations(pages)
        .filter("is_timely")
        .select(*FIRE_KEY)
        .dropDuplicates()
    )
    return create_idempotent_writer(
        new_fires, warehouse.table("live_new_fires"), Table.append
    )


def _build_request_log_entries(batch_df: DataFrame) -> DataFrame:
    """Return one row per request with its `offsets` and, if ready, its page count and `totals`."""
    ready_pages = batch_df.filter("is_ready").dropDuplicates(PAGE_KEY)
    totals = F.struct(*(name for name in FIRE_DAILY.names if name not in CITY_DAY_KEY))
    request_totals = fire_daily.from_pages(
        ready_pages, per=["fetched_at", "request_id"]
    )
    seen_pages = batch_df.withColumnRenamed("request_date", "date")
    seen_pages = seen_pages.select(*_REQUEST_KEY, "page_offset", "is_ready")
    return (
        union_all(
            [seen_pages, request_totals.select(*_REQUEST_KEY, totals.alias("totals"))]
        )
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.collect_set("page_offset").alias("offsets"),
            F.size(
                F.collect_set(F.when(F.col("is_ready"), F.col("page_offset")))
            ).alias("pages"),
            F.max("totals").alias("totals"),
        )
    )


def _get_latest_daily_totals(log_entries: DataFrame) -> DataFrame:
    """Return each city-day's totals from the latest request whose totals cover every page seen."""
    num_pages_seen = F.size(F.array_distinct(F.flatten(F.collect_set("offsets"))))
    requests = log_entries.groupBy(*_REQUEST_KEY).agg(
        F.max("totals").alias("totals"),
        (F.max("pages") == num_pages_seen).alias("is_complete"),
    )
    latest_requests = last_per_group(
        requests.filter("is_complete"), CITY_DAY_KEY, ["fetched_at", "request_id"]
    )
    return latest_requests.select(*CITY_DAY_KEY, "totals.*").select(*FIRE_DAILY.names)
