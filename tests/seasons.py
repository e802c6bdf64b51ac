"""Synthetic regression data and reference statistical calculations for the model tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from capshare.plans.panels.features import CAP_SHARE_COLUMNS, DRAFT_SHARE_COLUMNS

SHARE_COLUMNS = list(CAP_SHARE_COLUMNS)


def team_seasons(
    teams: int = 40, years: range = range(2013, 2025), seed: int = 0
) -> pd.DataFrame:
    """Generate an unbalanced panel with outlier shares, where wins depend on team effects and QB and RB cap shares."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        [(year, f"team {team}") for team in range(teams) for year in years],
        columns=["year", "team"],
    )
    pdf[SHARE_COLUMNS] = rng.gamma(
        4, np.linspace(0.002, 0.03, len(SHARE_COLUMNS)), (len(pdf), len(SHARE_COLUMNS))
    )
    pdf.loc[rng.random(len(pdf)) < 0.4, "cap_ls"] = 0.0
    pdf.loc[pdf.index[:1], ["cap_te", "cap_wr"]] = [-0.05, 0.9]
    pdf[list(DRAFT_SHARE_COLUMNS)] = rng.dirichlet(
        np.full(len(DRAFT_SHARE_COLUMNS), 0.3), len(pdf)
    )
    team_effect = np.repeat(rng.normal(0, 0.1, teams), len(years))
    win_pct = (
        0.35
        + 1.5 * pdf["cap_qb"]
        - 0.4 * pdf["cap_rb"]
        + team_effect
        + rng.normal(0, 0.1, len(pdf))
    )
    pdf = pdf.assign(
        games=16,
        win_pct=(win_pct.clip(0, 1) * 16).round() / 16,
        cap_vdu=1 - pdf[SHARE_COLUMNS].sum(axis=1),
    )
    return (
        pdf[rng.random(len(pdf)) < 0.9].astype({"year": "int32"}).reset_index(drop=True)
    )


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    string_dtypes = {
        name: "string" for name, dtype in pdf.dtypes.items() if dtype == "object"
    }
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.astype(string_dtypes), preserve_index=False)
    )


def to_pandas(df: DataFrame, *index_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_columns), verify_integrity=True)
        if index_columns
        else pdf
    )


def build_design_matrix(
    pdf: pd.DataFrame, terms: list[str] = SHARE_COLUMNS
) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[terms]])


def solve_least_squares(x: np.ndarray, y) -> np.ndarray:
    return np.linalg.lstsq(x, np.asarray(y), rcond=None)[0]


def rss(x: np.ndarray, y) -> float:
    return float(((y - x @ solve_least_squares(x, y)) ** 2).sum())


def t_test_p_value(t: float, df: float) -> float:
    """Return the two-sided p-value of a Student's t statistic, using numerical integration."""
    return f_test_p_value(t * t, 1, df)


def f_test_p_value(f: float, df1: float, df2: float) -> float:
    """Return the upper-tail F p-value by Gauss-Legendre quadrature, after a substitution that smooths the integrand."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(start: float) -> float:
        angle = start + (nodes + 1) / 2 * (math.pi / 2 - start)
        return (
            (math.pi / 2 - start)
            * weights
            @ (np.sin(angle) ** (df1 - 1) * np.cos(angle) ** (df2 - 1))
        )

    return integrate_tail(math.atan(math.sqrt(df1 * f / df2))) / integrate_tail(0)
