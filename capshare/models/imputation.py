"""Cap share imputation for contracts with no history.

A yearly charge is close to the contract's average annual value, and the cap grows over time, so the share is modelled
as linear in annual value with a time-varying slope. If the contract value or length is missing, the model falls back
to the available fields, so no rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import clip, nan_to_null
from capshare.models.least_squares import fit_ridge, linear_sql
from capshare.operators.moments import Moments, compute_moments
from capshare.operators.reshape import filter_not_null
from capshare.plans.cap.ledger import CHARGE_FIELDS
from capshare.rules import STANDARD, TOTAL, Rules
from capshare.sources.sinks import export_csv, export_table
from capshare.sources.tables import read_contracts

_ANNUAL_VALUE_SQL = "CASE WHEN years >= 1 THEN value / years END"
# ``era`` is the year being predicted, in decades since the start of the study period.
PREDICTORS = {
    "era": "era",
    "pay": f"coalesce({_ANNUAL_VALUE_SQL}, 0D)",
    "pay_by_era": f"coalesce({_ANNUAL_VALUE_SQL}, 0D) * era",
    "pay_unknown": f"double({_ANNUAL_VALUE_SQL} IS NULL)",
    "value_instead": f"if({_ANNUAL_VALUE_SQL} IS NULL, coalesce(value, 0D), 0D)",
    "guarantee_instead": "if(value IS NULL, coalesce(guaranteed, 0D) / greatest(years, 1), 0D)",
}


def with_predictors(
    contracts: DataFrame, year_col: str, rules: Rules = STANDARD
) -> DataFrame:
    """Add the ``PREDICTORS`` columns for each contract's cap share in the year given by ``year_col``."""
    cleaned_cols = {name: nan_to_null(name) for name in ("value", "guaranteed")}
    with_era = contracts.withColumns(
        {**cleaned_cols, "era": F.expr(f"({year_col} - {rules.first_year}) / 10")}
    )
    return with_era.withColumns(
        {name: F.expr(predictor) for name, predictor in PREDICTORS.items()}
    )


def first_year_shares(contracts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return contracts signed in the study period, with predictors and the maximum signing-year share as ``actual``."""
    in_first_year = f"entry.team IS DISTINCT FROM '{TOTAL}' AND trim(entry.year) = string(year_signed)"
    share_expr = f"CASE WHEN {in_first_year} AND NOT isnan(entry.cap_percent) THEN entry.cap_percent END"
    signed_in_period = contracts.filter(
        F.col("year_signed").between(rules.first_year, rules.last_year)
    )
    actual = F.expr(f"array_max(transform(cols, entry -> {share_expr}))")
    return with_predictors(
        signed_in_period.withColumn("actual", actual), "year_signed", rules
    )


def share_moments(examples: DataFrame) -> Moments:
    """Compute the share model's training moments from the ``first_year_shares`` rows with a non-null ``actual``."""
    return compute_moments(filter_not_null(examples, "actual"), [*PREDICTORS, "actual"])


def estimate_shares(contracts: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Predict shares for contracts with no history (role ``imputed``) and held-out contracts (role ``test``)."""
    examples = first_year_shares(contracts, rules)
    is_training = f"year_signed <= {rules.last_training_year}"
    train_moments = share_moments(examples.filter(is_training))
    prediction_expr = (
        linear_sql(fit_ridge(train_moments, 0.0), list(PREDICTORS))
        if train_moments.n
        else "double(NULL)"
    )
    return examples.filter(
        f"cols IS NULL OR (NOT {is_training} AND actual IS NOT NULL)"
    ).select(
        "feed_row",
        F.expr("if(cols IS NULL, 'imputed', 'test') AS role"),
        "actual",
        clip(F.expr(prediction_expr), 0.0, 1.0).alias("predicted"),
    )


def missing_history_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Impute first-year cap shares for contracts with no history, and write the estimates and held-out error."""
    contracts = read_contracts(spark, data_dir, CHARGE_FIELDS)
    estimates = export_table(
        estimate_shares(contracts, rules), output_dir, "estimated_first_year_shares"
    )
    metrics = estimates.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(abs(predicted - actual)) AS mae"
    )
    export_csv(metrics, output_dir, "results/missing_history_imputation")
    return estimates
