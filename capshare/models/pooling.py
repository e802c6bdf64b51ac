"""Multiple imputation to test whether adding contracts with no history to the ledger changes the conclusions.

Each imputation draws the share model's coefficients from their sampling distribution, samples a share for each year of
every such contract, adds those charges to the ledger and refits the main model. The fits are pooled using Rubin's
rules, with the degrees of freedom of Barnard and Rubin (Biometrika, 1999).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.labels import recode
from capshare.models.imputation import (
    PREDICTORS,
    first_year_shares,
    share_moments,
    with_predictors,
)
from capshare.models.least_squares import Fit, fit_ols, fit_ridge, invert, min_rss
from capshare.models.regression import t_test
from capshare.models.tables import create_result_table
from capshare.operators.joins import join_null_safe
from capshare.operators.moments import Moments, compute_moments_by_key
from capshare.operators.reshape import filter_not_null
from capshare.operators.shares import with_group_count
from capshare.operators.skew import find_hot_keys
from capshare.plans.cap.ledger import divide_charges, read_cap_inputs, get_split_keys
from capshare.plans.contracts.audit import studied_term, filter_missing_history
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.plans.panels.features import (
    CAP_SHARE_COLUMNS,
    load_cap_features,
    sum_per_position,
)
from capshare.rules import STANDARD, Rules
from capshare.sources.sinks import export_csv

SIGNIFICANCE_LEVEL = 0.05

_CONTRACT_YEAR_COLUMNS = (
    "player",
    "otc_id",
    "year",
    "team",
    "year_signed",
    "years",
    "value",
    "guaranteed",
)
_POOLED_SCHEMA = """term string, estimate double, std_error double, t_value double, p_value double, df double,
    missing_information double, observed_estimate double, observed_p_value double, conclusion_changes boolean,
    imputations int, n bigint"""


def find_missing_charges(
    contracts: DataFrame, positions: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the ledger rows to impute for contracts with no history, with predictors in place of shares.

    Emits one row per contract year in which the player has no share from another contract. Rows are standardised,
    deduplicated and given a group count for splitting, like all other charges.
    """
    contract_years = filter_not_null(
        filter_missing_history(contracts), "otc_id"
    ).select("*", F.explode(studied_term(rules)).alias("year"))
    with_positions = join_null_safe(
        contract_years, positions, {"position": "contracts_data_position"}
    )
    standardised_cols = {
        "team": recode("team", rules.team_aliases),
        "position": F.col("position_mapping"),
    }
    charges = (
        with_positions.withColumns(standardised_cols)
        .select(*_CONTRACT_YEAR_COLUMNS, "position")
        .distinct()
    )
    observed_charges = filter_not_null(
        explode_yearly_entries(contracts, ["otc_id"], rules.years),
        "otc_id",
        "cap_percent",
    )
    missing_charges = join_null_safe(
        charges,
        observed_charges.select("otc_id", "year").distinct(),
        ["otc_id", "year"],
        "anti",
    )
    hot_keys = find_hot_keys(contracts, "otc_id")
    return with_predictors(
        with_group_count(
            missing_charges, get_split_keys(rules), "year", "num_positions", hot_keys
        ),
        "year",
        rules,
    )


def impute_charges(
    missing_charges: DataFrame, train_moments: Moments, imputations: int, seed: int
) -> DataFrame:
    """Sample a share for each ``find_missing_charges`` row per ``imputation`` (1-based); empty without training rows.

    The noise is log-normal with mean 1, which keeps shares positive and lets larger shares vary more. It is derived
    from a hash of the contract's fields, so it is deterministic regardless of partitioning.
    """
    rng = np.random.default_rng(seed)
    models_sql = ", ".join(
        _sample_model_sql(imputation_id, train_moments, rng)
        for imputation_id in range(1, imputations + 1)
    )
    row_hash = F.xxhash64(F.lit(seed), *_CONTRACT_YEAR_COLUMNS)
    hashed_charges = missing_charges.filter(F.lit(train_moments.n > 0)).withColumn(
        "lot", row_hash
    )
    with_models = hashed_charges.selectExpr(
        "*", f"inline(array({models_sql})) AS (imputation, spread, weights)"
    )

    prediction_expr = " + ".join(
        f"weights[{term_idx}] * {term}"
        for term_idx, term in enumerate(["1", *PREDICTORS])
    )
    u, v = (
        f"(shiftrightunsigned(xxhash64(lot, imputation, {stream}), 11) + 1) / pow(2, 53)"
        for stream in (0, 1)
    )
    noise_expr = (
        f"exp(spread * sqrt(-2 * ln({u})) * cos(2 * pi() * {v}) - spread * spread / 2)"
    )
    return divide_charges(
        with_models.withColumn(
            "cap_percent",
            F.expr(f"least(greatest(({prediction_expr}) * {noise_expr}, 0), 1)"),
        )
    )


def build_imputed_features(
    features: DataFrame, imputed_shares: DataFrame, imputations: int
) -> DataFrame:
    """Build the regression features for each imputation; ``imputation`` 0 holds the observed data only.

    Only player-years with no observed share are imputed, so observed shares never need re-splitting and a completed
    ledger is the sum of the observed and imputed ledgers.
    """
    key_cols = ["imputation", "year", "team"]
    imputed_totals = imputed_shares.groupBy(*key_cols).agg(
        *sum_per_position(
            "cap_pct_team", [f"more_{name}" for name in CAP_SHARE_COLUMNS]
        )
    )
    replicated = features.selectExpr(
        "*", f"explode(sequence(0, {imputations})) AS imputation"
    )
    total_exprs = (
        f"{name} + coalesce(more_{name}, 0D) AS {name}" for name in CAP_SHARE_COLUMNS
    )
    return replicated.join(imputed_totals, key_cols, "left").selectExpr(
        *key_cols, "win_pct", *total_exprs
    )


def pool_fits(
    spark: SparkSession, observed_fit: Fit | None, fits: Sequence[Fit], n: int
) -> DataFrame:
    """Return each term's pooled t-test, fraction of variance due to imputation, and t-test on the observed data."""
    rows = []
    for term_idx, term in enumerate(["intercept", *CAP_SHARE_COLUMNS]):
        pooled_stats = (
            _apply_rubins_rules(fits, term_idx) if len(fits) > 1 else (None,) * 6
        )
        observed_stats = (None, None)
        if observed_fit:
            estimate = observed_fit.estimates[term_idx]
            observed_stats = (
                estimate,
                t_test(estimate, observed_fit.variances[term_idx], observed_fit.df)[2],
            )
        signs = [
            _significant_sign(pooled_stats[0], pooled_stats[3]),
            _significant_sign(*observed_stats),
        ]
        rows.append(
            (
                term,
                *pooled_stats,
                *observed_stats,
                None if None in signs else signs[0] != signs[1],
                len(fits),
                n,
            )
        )
    return create_result_table(spark, rows, _POOLED_SCHEMA)


def _sample_model_sql(
    imputation_id: int, train_moments: Moments, rng: np.random.Generator
) -> str:
    """Sample a model as a SQL struct: imputation ID, log-normal sigma matching the residual variance, coefficients."""
    n = max(train_moments.n, 1)
    df = max(train_moments.n - len(train_moments.columns), 1)
    variance = min_rss(train_moments) / rng.chisquare(df)
    covariance = variance * invert(train_moments.scatter[:-1, :-1])[0]
    # Unlike other factorisations, the symmetric square root is stable under small perturbations of the moments.
    eigvals, eigvecs = np.linalg.eigh(covariance)
    cov_sqrt = eigvecs * np.sqrt(np.maximum(eigvals, 0)) @ eigvecs.T
    slopes = fit_ridge(train_moments, 0.0)[1:] + cov_sqrt @ rng.standard_normal(
        len(cov_sqrt)
    )
    intercept = (
        rng.normal(train_moments.mean[-1], math.sqrt(variance / n))
        - train_moments.mean[:-1] @ slopes
    )
    fitted_mean_square = (train_moments.products[-1, -1] - min_rss(train_moments)) / n
    sigma = (
        math.sqrt(math.log1p(variance / fitted_mean_square))
        if fitted_mean_square > 0
        else 0.0
    )
    weights_sql = ", ".join(f"{float(weight)!r}D" for weight in [intercept, *slopes])
    return f"struct({imputation_id}, {sigma!r}D, array({weights_sql}))"


def _apply_rubins_rules(fits: Sequence[Fit], term_idx: int) -> tuple:
    """Return a term's pooled estimate, standard error, t-value, p-value, degrees of freedom and missing information."""
    estimates = np.array([fit.estimates[term_idx] for fit in fits])
    within_var = np.mean([fit.variances[term_idx] for fit in fits])
    between_var = (1 + 1 / len(fits)) * estimates.var(ddof=1)
    if not within_var:
        return estimates.mean(), math.sqrt(between_var), None, None, None, None
    missing_info = between_var / (within_var + between_var)
    complete_df = fits[0].df
    observed_df = (
        (complete_df + 1) / (complete_df + 3) * complete_df * (1 - missing_info)
    )
    df = 1 / (missing_info**2 / (len(fits) - 1) + 1 / observed_df)
    return (
        estimates.mean(),
        *t_test(estimates.mean(), within_var + between_var, df),
        df,
        missing_info,
    )


def _significant_sign(estimate: float | None, p_value: float | None) -> int | None:
    """Return the sign (1 or -1) of a significant effect, 0 if not significant, or None if there is no p-value."""
    return (
        None
        if p_value is None
        else int(np.sign(estimate)) * int(p_value < SIGNIFICANCE_LEVEL)
    )


def win_regression_pooled_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    imputations: int = 20,
    seed: int = 0,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Run multiple imputation on missing histories, refit the main model per imputation, and write pooled estimates."""
    contracts, positions = read_cap_inputs(spark, data_dir)
    train_moments = share_moments(first_year_shares(contracts, rules))
    imputed_shares = impute_charges(
        find_missing_charges(contracts, positions, rules),
        train_moments,
        imputations,
        seed,
    )
    imputed_features = build_imputed_features(
        load_cap_features(spark, data_dir, rules), imputed_shares, imputations
    )

    columns = [*CAP_SHARE_COLUMNS, "win_pct"]
    moments_by_imputation = compute_moments_by_key(
        imputed_features, columns, "imputation"
    )
    observed = moments_by_imputation.pop(0, Moments.of_nothing(columns))
    pooled = pool_fits(
        spark,
        fit_ols(observed),
        list(filter(None, map(fit_ols, moments_by_imputation.values()))),
        observed.n,
    )
    return export_csv(pooled, output_dir, "results/win_regression_pooled_imputation")
