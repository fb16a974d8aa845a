"""Stateful streaming operators that use Spark's state store and emit only new or changed rows.

None uses a watermark, so late-arriving data is never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from emberwind.functions.logic import any_of

_PAGE_STATE_SCHEMA = "is_closed boolean, pages array<struct<start long, size long, more boolean, page string>>"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def track_running_min_max(
    df: DataFrame,
    keys: Sequence[str],
    least: Mapping[str, Column] | None = None,
    greatest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Emit each key's running minimums and maximums whenever a micro-batch changes one of them.

    Use with update output mode. State is one row per key, and hot keys are partially aggregated
    before the shuffle. Null sorts below every other value. Each value is tagged with its batch
    timestamp to distinguish real changes from duplicate or late rows that change nothing.
    """
    least, greatest, batch_time = (
        least or {},
        greatest or {},
        F.unix_micros(F.current_timestamp()),
    )
    timestamps = {
        **dict.fromkeys(least, batch_time),
        **dict.fromkeys(greatest, -batch_time),
    }
    timestamped_cols = (
        F.struct(value.alias("value"), timestamps[name].alias("stamp")).alias(name)
        for name, value in {**least, **greatest}.items()
    )
    return (
        df.select(*keys, *timestamped_cols)
        .groupBy(*keys)
        .agg(
            *(
                (F.min if name in least else F.max)(name).alias(name)
                for name in timestamps
            )
        )
        .where(
            any_of(
                F.col(name)["stamp"] == timestamp
                for name, timestamp in timestamps.items()
            )
        )
        .select(*keys, *(F.col(name)["value"].alias(name) for name in timestamps))
    )


def buffer_pages_until_complete(parsed_df: DataFrame) -> DataFrame:
    """Emit each request's parsed pages once, in the micro-batch that completes its page sequence.

    Pages are buffered in per-request state until the sequence is complete or a page fails. The
    buffer is then cleared, leaving only a closed flag so that late duplicates are ignored.
    """

    # A nested function is serialized by value, so executors do not need this package installed.
    def buffer_pages(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_closed, buffered_pages = state.get if state.exists else (False, [])
        pages = {
            offset: (size, has_more, page)
            for offset, size, has_more, page in buffered_pages
        }
        for new_row in (row for pdf in pdf_iter for row in pdf.itertuples()):
            is_closed |= not new_row.is_good
            pages[new_row.page_offset] = new_row.size, new_row.has_more, new_row.page

        ordered_pages, remaining_pages, offset, has_more = [], dict(pages), 0, True
        while has_more and offset in remaining_pages:
            size, has_more, page = remaining_pages.pop(offset)
            ordered_pages.append(page)
            offset += size
        if has_more and not is_closed:
            state.update((False, [(offset, *page) for offset, page in pages.items()]))
            return
        state.update((True, []))
        if not is_closed:
            yield pd.DataFrame({"page": ordered_pages})

    size = F.zeroifnull(F.array_size("features")).alias("size")
    page = F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS).alias("page")
    return (
        parsed_df.select("request_id", "page_offset", "is_good", "has_more", size, page)
        .groupBy("request_id")
        .applyInPandasWithState(
            buffer_pages,
            "page string",
            _PAGE_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            F.inline(
                F.array(
                    F.from_json(
                        "page", parsed_df.schema, _MICROSECOND_TIMESTAMP_OPTIONS
                    )
                )
            )
        )
    )
