"""An exact similarity join on Levenshtein distance that avoids comparing all pairs.

If a string is split into d + 1 segments, d edits leave at least one unchanged. Two strings are therefore candidates
only if a segment of one occurs in the other at a nearby offset, which is an equi-join. The probe offsets follow Li,
Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (VLDB 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capshare.operators.joins import join_null_safe


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with equal ``keys`` whose strings are within ``max_distance`` edits, adding a ``distance`` column.

    Null and empty strings never match. A pair appears once per shared segment, so deduplicate the result with an
    aggregation or ``distinct``. Each left row is exploded into several probes, so pass the smaller side as ``left``.
    """
    num_segments = max_distance + 1
    start = f"int(_length * _piece DIV {num_segments})"
    segment_length = f"int(_length * (_piece + 1) DIV {num_segments}) - {start}"
    index_df = right.selectExpr(
        "*",
        f"length({right_col}) AS _length",
        f"explode(sequence(0, {max_distance})) AS _piece",
    ).selectExpr("*", f"substring({right_col}, {start} + 1, {segment_length}) AS _text")
    probes = ", ".join(
        f"struct({segment}, {len_diff}, {shift})"
        for segment, len_diff, shift in _probes(max_distance)
    )
    probe_df = (
        left.selectExpr("*", f"inline(array({probes})) AS (_piece, _longer, _shift)")
        .selectExpr("*", f"length({left_col}) - _longer AS _length")
        .filter(f"least(_length, _length + _longer) > 0 AND {start} + _shift >= 0")
        .selectExpr(
            "*",
            f"substring({left_col}, {start} + _shift + 1, {segment_length}) AS _text",
        )
    )
    segment_keys = ["_length", "_piece", "_text"]
    return (
        join_null_safe(probe_df, index_df, [*keys, *segment_keys], "inner")
        .drop(*segment_keys, "_longer", "_shift")
        .withColumn("distance", F.levenshtein(left_col, right_col, max_distance))
        .filter("distance >= 0")
    )


def _probes(max_distance: int) -> list[tuple[int, int, int]]:
    """List the (segment index, probe length minus indexed length, segment shift) combinations to try.

    At least one unchanged segment has no more edits before it than segments before it, and likewise after it.
    """
    return [
        (segment, len_diff, shift)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        for len_diff in range(
            shift - (max_distance - segment), shift + (max_distance - segment) + 1
        )
    ]
