"""Feature selection over positions. Each job scans the data once, regardless of how many models it compares."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from capshare.models.least_squares import explained, fit_lasso, held_out_errors, invert
from capshare.models.regression import cap_moments
from capshare.models.tables import create_result_table
from capshare.operators.moments import compute_moments, compute_moments_by_key
from capshare.plans.panels.features import CAP_SHARE_COLUMNS, load_cap_features
from capshare.rules import STANDARD, Rules
from capshare.sources.sinks import export_csv

RIDGE_EXPONENTS = range(-5, 0)
LASSO_PENALTIES = tuple(0.05 / 2**step for step in range(10))
# A fit with RSS or (1 - R-squared) below this threshold is treated as perfect and has no finite AIC, BIC or VIF.
PERFECT_FIT = 1e-9


def inflation_factors(features: DataFrame) -> DataFrame:
    """Compute each cap share's R-squared against the other ten, and its variance inflation factor."""
    moments = compute_moments(features, CAP_SHARE_COLUMNS)
    rows = []
    for term in CAP_SHARE_COLUMNS:
        r_squared = explained(
            moments.select(
                *(other for other in CAP_SHARE_COLUMNS if other != term), term
            )
        )
        is_finite = r_squared is not None and r_squared <= 1 - PERFECT_FIT
        rows.append(
            (term, r_squared, max(1 / (1 - r_squared), 1.0) if is_finite else None)
        )
    return create_result_table(
        features.sparkSession, rows, "term string, r_squared double, vif double"
    )


def score_subsets(features: DataFrame) -> DataFrame:
    """Compute the model's residual sum of squares, AIC and BIC for every subset of the cap shares."""
    moments = cap_moments(features)
    rows = []
    for size in range(len(CAP_SHARE_COLUMNS) + 1):
        subsets = np.array(
            list(combinations(range(len(CAP_SHARE_COLUMNS)), size)), dtype=int
        )
        inverses, _ = invert(moments.scatter[subsets[:, :, None], subsets[:, None, :]])
        scatter_xy = moments.scatter[subsets, -1]
        explained_ss = np.einsum("si,sij,sj->s", scatter_xy, inverses, scatter_xy)
        for subset, rss in zip(
            subsets, np.maximum(moments.scatter[-1, -1] - explained_ss, 0)
        ):
            aic = bic = None
            if rss >= PERFECT_FIT:
                aic, bic = (
                    moments.n * math.log(rss / moments.n) + penalty * (size + 1)
                    for penalty in (2, math.log(moments.n))
                )
            rows.append(
                (
                    "+".join(CAP_SHARE_COLUMNS[i] for i in subset) or "none",
                    size,
                    rss,
                    aic,
                    bic,
                )
            )
    return create_result_table(
        features.sparkSession,
        rows,
        "terms string, term_count int, rss double, aic double, bic double",
    )


def cross_validate_ridge(features: DataFrame) -> DataFrame:
    """Compute the leave-one-year-out mean squared error of a ridge regression for each penalty and year."""
    folds = compute_moments_by_key(features, [*CAP_SHARE_COLUMNS, "win_pct"], "year")
    rows = []
    for exponent in RIDGE_EXPONENTS:
        errors = held_out_errors(folds, 10.0**exponent)
        overall_mse = (
            np.average(
                list(errors.values()), weights=[folds[year].n for year in errors]
            )
            if errors
            else None
        )
        rows += [
            (exponent, year, fold.n, errors.get(year), overall_mse)
            for year, fold in folds.items()
        ]
    schema = (
        "penalty_exp int, year int, test_rows bigint, mse double, overall_mse double"
    )
    return create_result_table(features.sparkSession, rows, schema)


def trace_lasso(features: DataFrame) -> DataFrame:
    """Compute the lasso coefficients of the standardised cap shares along the decreasing ``LASSO_PENALTIES``."""
    moments = cap_moments(features)
    rows, slopes = [], np.zeros(len(CAP_SHARE_COLUMNS))
    for step, penalty in enumerate(LASSO_PENALTIES):
        slopes = fit_lasso(moments, penalty, start=slopes)
        rows += [
            (step, term, penalty, slope)
            for term, slope in zip(CAP_SHARE_COLUMNS, slopes)
        ]
    return create_result_table(
        features.sparkSession,
        rows,
        "step int, term string, penalty double, estimate double",
    )


def predictor_collinearity(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the variance inflation factors of the cap shares, which are subject to a common budget constraint."""
    return inflation_factors(load_cap_features(spark, data_dir, rules))


def win_model_subset_search(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Score every subset of the cap shares as predictors of win percentage."""
    return score_subsets(load_cap_features(spark, data_dir, rules))


def win_ridge_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Write the leave-one-season-out errors of ridge regressions of win percentage on cap shares."""
    errors = cross_validate_ridge(load_cap_features(spark, data_dir, rules))
    return export_csv(errors, output_dir, "results/win_ridge_cross_validation")


def win_lasso_path(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compute the lasso path, showing the order in which positions enter the model as the penalty decreases."""
    return trace_lasso(load_cap_features(spark, data_dir, rules))
