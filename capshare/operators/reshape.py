"""Reshaping operators that change the grain of a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

COPIES_PER_BLOCK = 100_000


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to a Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flatten_records(
    df: DataFrame, array_col: str, keep: Sequence[str], index_col: str | None = None
) -> DataFrame:
    """Explode an array of structs into the ``keep`` columns, an optional 0-based ``index_col`` and the struct fields."""
    if index_col is None:
        return df.selectExpr(*keep, f"inline({array_col})")
    return df.selectExpr(
        *keep, f"posexplode({array_col}) AS ({index_col}, _record)"
    ).selectExpr(*keep, index_col, "_record.*")


def unpivot_groups(
    df: DataFrame,
    groups: Iterable[Sequence[str]],
    output_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each group of columns or SQL expressions into its own row of ``output_cols``, in a single scan."""
    groups = list(groups)
    values_sql = ", ".join(expr for group in groups for expr in group)
    return df.selectExpr(
        *keep, f"stack({len(groups)}, {values_sql}) AS ({', '.join(output_cols)})"
    )


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).count().withColumnRenamed("count", "copies")


def restore_copies(df: DataFrame, block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Invert ``collapse_copies``, numbering each row's duplicates from 0 in ``copy_no``.

    Duplicates are distributed across tasks in blocks, so a row repeated a billion times does not skew a single task.
    """
    blocks_df = df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {block})) AS _first"
    )
    return (
        blocks_df.repartition(*blocks_df.columns)
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {block}, copies) - 1)) AS copy_no",
        )
        .drop("_first", "copies")
    )
