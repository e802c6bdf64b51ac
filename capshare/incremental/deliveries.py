"""Split a feed into batches by arrival time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival_time(
    feed: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split the feed into consecutive batches covering equal time intervals. ``arrival_col`` must not contain nulls."""
    start, end = _get_arrival_range(feed, arrival_col)
    return _split_at_timestamps(
        feed,
        arrival_col,
        [start + (end - start) * i / num_batches for i in range(1, num_batches)],
    )


def split_off_latest_batch(
    feed: DataFrame, arrival_col: str, lookback: timedelta
) -> list[DataFrame]:
    """Split the feed into rows that arrived at least ``lookback`` before the latest row, and the remaining rows."""
    return _split_at_timestamps(
        feed, arrival_col, [_get_arrival_range(feed, arrival_col)[1] - lookback]
    )


def _get_arrival_range(feed: DataFrame, arrival_col: str) -> tuple[datetime, datetime]:
    """Return the min and max arrival times. An empty feed defaults to the epoch, since any split point works."""
    start, end = feed.select(F.min(arrival_col), F.max(arrival_col)).first()
    return (start, end) if start else (datetime(1970, 1, 1),) * 2


def _split_at_timestamps(
    feed: DataFrame, arrival_col: str, cutoffs: list[datetime]
) -> list[DataFrame]:
    predicates = [
        "true",
        *(f"{arrival_col} > TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs),
        "false",
    ]
    return [
        feed.filter(f"{after_start} AND NOT {after_end}")
        for after_start, after_end in zip(predicates, predicates[1:])
    ]
