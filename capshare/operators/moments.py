"""Column moments and cross products: the sufficient statistics for fitting a linear model."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, means, co-moments and ranges of a set of columns. Moments of disjoint row sets merge with ``+``.

    ``centred`` holds the sums of products of deviations from the mean. Deriving them from raw sums of products would
    cause catastrophic cancellation for a column whose spread is small relative to its magnitude.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    centred: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_nothing(cls, columns: Sequence[str]) -> Moments:
        k = len(columns)
        return cls(
            tuple(columns),
            0,
            np.zeros(k),
            np.zeros((k, k)),
            np.full(k, np.inf),
            np.full(k, -np.inf),
        )

    def __add__(self, other: Moments) -> Moments:
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        delta = other.mean - self.mean
        weight = other.n / max(self.n + other.n, 1)
        centred = (
            self.centred + other.centred + self.n * weight * np.outer(delta, delta)
        )
        return Moments(
            self.columns,
            self.n + other.n,
            self.mean + weight * delta,
            centred,
            low,
            high,
        )

    def select(self, *columns: str) -> Moments:
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            columns,
            self.n,
            self.mean[idx],
            self.centred[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    @cached_property
    def products(self) -> np.ndarray:
        """The raw (uncentred) sums of products."""
        return self.centred + self.n * np.outer(self.mean, self.mean)

    @cached_property
    def varies(self) -> np.ndarray:
        """A boolean mask of the columns whose range exceeds floating-point summation error."""
        return self.high - self.low > 1e-15 + 1e-12 * np.abs(self.mean)

    @cached_property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: ``centred`` with the entries of constant columns set to exactly 0."""
        return self.centred * np.outer(self.varies, self.varies)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null numeric columns in a single pass."""
    return compute_moments_by_key(df.withColumn("_all", F.lit(0)), columns, "_all").get(
        0, Moments.of_nothing(columns)
    )


def compute_moments_by_key(
    df: DataFrame, columns: Sequence[str], key: str
) -> dict[Hashable, Moments]:
    """Compute the moments per ``key`` value in a single pass. The key must have low cardinality, e.g. a study year."""
    agg_exprs = [
        "count(*) AS n",
        "avg(_x) AS mean",
        "min(_x) AS low",
        "max(_x) AS high",
    ]
    groups: dict[Hashable, list[Row]] = {}
    for row in _sum_products(
        df, columns, columns, "count(*) * covar_pop(_x, {})", [key], agg_exprs
    ):
        groups.setdefault(row[key], []).append(row)
    fields = ("mean", "products", "low", "high")
    return {
        value: Moments(
            tuple(columns),
            group[0].n,
            *(np.array([row[name] for row in group]) for name in fields),
        )
        for value, group in groups.items()
    }


def cross_products(
    df: DataFrame, left: Sequence[str], right: Sequence[str]
) -> np.ndarray:
    """Compute the matrix of summed products of each ``left`` and ``right`` SQL expression in a single pass."""
    sums = [row.products for row in _sum_products(df, left, right, "sum(_x * ({}))")]
    return np.array(sums) if sums else np.zeros((len(left), len(right)))


def _sum_products(
    df: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    product_template: str,
    keys: Sequence[str] = (),
    agg_exprs: Sequence[str] = (),
) -> list[Row]:
    """Aggregate each matrix row as its own group, keeping the generated code size linear in the number of columns."""
    values_sql = ", ".join(f"double({expr})" for expr in left)
    products_expr = (
        "array(" + ", ".join(map(product_template.format, right)) + ") AS products"
    )
    exploded_df = df.selectExpr("*", f"posexplode(array({values_sql})) AS (_place, _x)")
    sums = (
        exploded_df.groupBy(*keys, "_place")
        .agg(*map(F.expr, [products_expr, *agg_exprs]))
        .collect()
    )
    return sorted(sums, key=lambda row: row[: len(keys) + 1])
