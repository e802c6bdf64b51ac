"""Audit of the contracts excluded from the ledger for having no history, and of any coverage gaps they leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.functions.numeric import nan_to_null
from capshare.operators.joins import join_null_safe
from capshare.operators.ordering import number_rows, top_per_group
from capshare.operators.reshape import filter_not_null, unpivot_groups
from capshare.plans.contracts.history import explode_yearly_entries
from capshare.rules import STANDARD, Rules
from capshare.sources.sinks import export_csv, export_table
from capshare.sources.tables import read_contracts

GUARANTEE_PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of approx_percentile is at most 1 / accuracy.
GUARANTEE_ACCURACY = 1_000


def filter_missing_history(contracts_df: DataFrame) -> DataFrame:
    """Return the contracts whose history is null. An empty array does not count as missing."""
    amount_cols = {name: nan_to_null(name) for name in ("value", "guaranteed")}
    return contracts_df.filter("cols IS NULL").drop("cols").withColumns(amount_cols)


def is_audited(rules: Rules) -> Column:
    """Match contracts signed in or after the first study year, except in the year too recent to have histories."""
    return F.expr(
        f"year_signed >= {rules.first_year} AND year_signed != {rules.audit_skip_year}"
    )


def studied_term(rules: Rules) -> Column:
    """Return the array of study years in a contract's term. A length that is null or below 1 counts as one year."""
    years_expr = f"sequence({rules.first_year}, {rules.last_year})"
    return F.expr(
        f"filter({years_expr}, y -> y >= year_signed AND y < CAST(year_signed AS BIGINT) + greatest(years, 1))"
    )


def build_audit_rows(contracts_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Build the audit rows. ``index`` numbers all contracts without a history, so unaudited ones leave gaps."""
    return number_rows(
        filter_missing_history(contracts_df), "feed_row", "index"
    ).filter(is_audited(rules))


def compute_term_coverage(
    contracts_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """For each audited contract, count its study years that have a cap share in any of the player's histories."""
    audited_df = filter_missing_history(contracts_df).filter(is_audited(rules))
    terms_df = audited_df.select(
        "feed_row", "otc_id", "year_signed", studied_term(rules).alias("term")
    )
    charges_df = filter_not_null(
        explode_yearly_entries(contracts_df, ["otc_id"], rules.years),
        "otc_id",
        "cap_percent",
    )
    paid_years_df = charges_df.groupBy("otc_id").agg(
        F.collect_set("year").alias("paid")
    )
    return (
        join_null_safe(terms_df, paid_years_df, ["otc_id"])
        .selectExpr(
            "feed_row",
            "otc_id",
            "year_signed",
            "size(term) AS term_years",
            "coalesce(array_size(array_intersect(term, paid)), 0) AS covered_years",
        )
        .withColumn("needed", F.expr("covered_years < term_years"))
    )


def sample_per_year(audited_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a uniform sample stratified by signing year, weighting each row by the number of contracts it represents.

    Rows are selected by a hash of ``feed_row``, so the sample does not depend on the physical data layout.
    """
    order_by = [F.xxhash64(F.lit(seed), "feed_row"), "feed_row"]
    sample_df = top_per_group(audited_df, ["year_signed"], order_by, size, "draw_no")
    year_counts_df = audited_df.groupBy("year_signed").agg(
        F.expr("count(*) AS year_rows")
    )
    columns = [
        "year_signed",
        "draw_no",
        "feed_row",
        "player",
        "guaranteed",
        "year_rows",
    ]
    weight_expr = f"year_rows / least(year_rows, {size}) AS weight"
    return join_null_safe(sample_df, year_counts_df, ["year_signed"]).selectExpr(
        *columns, weight_expr
    )


def guarantee_quantiles(contracts_df: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Estimate guaranteed money percentiles per signing year, with and without a history, from mergeable sketches."""
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in GUARANTEE_PERCENTILES)
    stats_df = (
        contracts_df.filter(
            F.col("year_signed").between(rules.first_year, rules.last_year)
        )
        .filter("guaranteed IS NOT NULL AND NOT isnan(guaranteed)")
        .groupBy("year_signed", F.expr("cols IS NOT NULL AS has_history"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"approx_percentile(guaranteed, array({fractions_sql}), {GUARANTEE_ACCURACY}) AS amounts"
            ),
        )
    )
    percentile_exprs = [
        (str(pct), "n", f"amounts[{idx}]")
        for idx, pct in enumerate(GUARANTEE_PERCENTILES)
    ]
    return unpivot_groups(
        stats_df,
        percentile_exprs,
        ["pct", "n", "amount"],
        keep=["year_signed", "has_history"],
    )


def missing_history_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export the contracts without a history for review, sorted by guaranteed money in ascending order."""
    audit_df = build_audit_rows(read_contracts(spark, data_dir), rules)
    return export_table(
        audit_df.orderBy(F.asc_nulls_last("guaranteed"), "index"),
        output_dir,
        "missing_history_audit",
    )


def missing_history_coverage(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Flag each audited contract as ``needed`` unless the player's other contracts cover its years."""
    return compute_term_coverage(
        read_contracts(spark, data_dir, ["year", "team", "cap_percent"]), rules
    )


def audit_review_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 25,
    seed: int = 0,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Export a reproducible random sample of up to ``size`` audited contracts per year for manual review."""
    audited_df = filter_missing_history(read_contracts(spark, data_dir)).filter(
        is_audited(rules)
    )
    sample_df = sample_per_year(audited_df, size, seed).sortWithinPartitions(
        "year_signed", "draw_no"
    )
    return export_csv(sample_df, output_dir, "audit_review_sample")


def approx_guarantee_quantiles(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD
) -> DataFrame:
    """Compare the guaranteed money of contracts with and without a history, using approximate yearly percentiles."""
    return guarantee_quantiles(read_contracts(spark, data_dir), rules)
