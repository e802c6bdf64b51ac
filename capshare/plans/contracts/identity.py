"""Entity resolution between the contract feed's player ids and the league's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capshare.operators.components import connected_components
from capshare.operators.joins import join_null_safe, join_on_non_null_key
from capshare.operators.reshape import filter_not_null
from capshare.sources.scratch import materialize
from capshare.sources.tables import read_contracts


def extract_id_links(contracts_df: DataFrame) -> DataFrame:
    """Return the distinct ``otc_id`` and ``gsis_id`` pairs that appear on the same contract."""
    return (
        filter_not_null(contracts_df, "otc_id", "gsis_id")
        .select("otc_id", "gsis_id")
        .distinct()
    )


def resolve_identities(contracts_df: DataFrame) -> DataFrame:
    """Map each ``otc_id`` to the smallest one in its connected component, and add that component's id counts.

    Each ``gsis_id`` is represented by its ``owner``, the smallest ``otc_id`` paired with it. Most players are the owner
    of their ``gsis_id``, so only the few who share one are added to the graph.
    """
    id_pairs_df = (
        filter_not_null(contracts_df, "otc_id").select("otc_id", "gsis_id").distinct()
    )
    owners_df = (
        filter_not_null(contracts_df, "otc_id", "gsis_id")
        .groupBy("gsis_id")
        .agg(F.min("otc_id").alias("owner"))
    )
    edges_df = materialize(
        join_on_non_null_key(id_pairs_df, owners_df, "gsis_id").drop("gsis_id")
    )
    components_df = connected_components(
        edges_df.filter("otc_id != owner"), "otc_id", "owner"
    )
    players_df = edges_df.groupBy("otc_id").agg(
        F.expr("count_if(otc_id = owner) AS owns")
    )
    membership_df = join_null_safe(
        players_df, components_df, {"otc_id": "node"}
    ).selectExpr("otc_id", "coalesce(component, otc_id) AS group_id", "owns")
    group_counts_df = membership_df.groupBy("group_id").agg(
        F.expr("count(*) AS otc_ids"), F.expr("sum(owns) AS gsis_ids")
    )
    return join_null_safe(membership_df, group_counts_df, ["group_id"]).drop("owns")


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked player ids, exposing players with multiple ids and ids shared by multiple players."""
    return resolve_identities(read_contracts(spark, data_dir))
