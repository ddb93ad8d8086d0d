"""Greedy allocation of supply to demand, computed in parallel."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.operators.combine import union_all
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet
from tripmart.operators.running import running_sum
from tripmart.operators.settling import resolve_allocations
from tripmart.schemas import LONG, columns


def allocate_greedily(
    members_df: DataFrame,
    links_df: DataFrame,
    area_for_iteration: Callable[[int], Column],
) -> DataFrame:
    """Greedily match supply to demand, returning each transfer's `giver`, `taker` and `amount`.

    Each `member` of a `group` has a `balance` (positive for supply) and a `site` (an array of
    coordinates). Links are edges from `site` to `to_site` with a `distance`. Members of linked
    sites are candidate pairs, ordered by distance, giver and taker. Each transfers all it can.

    The result is identical to processing the pairs sequentially, but they are never materialized.
    `area_for_iteration` partitions the sites into areas, each of which resolves the transfers it
    can decide locally. The rest are deferred to an iteration with different boundaries, so every
    link must repeatedly fall within a single area for the loop to terminate.
    """
    members_df = members_df.select("group", "site", "member", "balance").where(
        "balance != 0"
    )
    col_types = {field.name: field.dataType for field in members_df.schema.toNullable()}
    output_schema = columns(
        **col_types, taker=col_types["member"], amount=LONG, distance=LONG
    )
    arrow_schema = to_arrow_schema(output_schema)
    is_transfer = F.isnotnull("taker")
    pending_df = spill_to_parquet(members_df)
    transfer_dfs = []
    for iteration in count():
        assigned_df = pending_df.withColumn("area", area_for_iteration(iteration))
        links_by_area = _find_active_links(assigned_df, links_df).groupBy(
            "link_group", "link_area"
        )
        cogrouped = assigned_df.groupBy("group", "area").cogroup(links_by_area)
        result_df = cogrouped.applyInArrow(
            lambda members, links: resolve_allocations(members, links, arrow_schema),
            output_schema,
        )
        state = materialize_with_stats(
            result_df, spill_to_parquet, waiting=F.count_if(~is_transfer)
        )
        transfer_dfs.append(state.rows.where(is_transfer))
        if not state.metrics["waiting"]:
            giver = F.col("member").alias("giver")
            return union_all(transfer_dfs).select(
                "group", giver, "taker", "amount", "distance"
            )
        pending_df = state.rows.where(~is_transfer).select(members_df.columns)


def _find_active_links(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the links from supply sites to demand sites, once per distinct endpoint area."""
    grouped = members_df.groupBy(
        "group", "site", "area", (F.col("balance") > 0).alias("gives")
    )
    queue_heads_df = grouped.agg(F.min("member"))
    supply_df = (
        queue_heads_df.where("gives")
        .drop("gives")
        .toDF("link_group", "site", "here", "giver")
    )
    demand_df = (
        queue_heads_df.where("NOT gives")
        .drop("gives")
        .toDF("link_group", "to_site", "there", "taker")
    )
    joined_df = supply_df.join(links_df, "site").join(
        demand_df, ["link_group", "to_site"]
    )
    return joined_df.withColumn(
        "link_area", F.explode(F.array_distinct(F.array("here", "there")))
    )


def assign_queue_positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket_cols: Sequence[str],
    member_col: str,
    balance_col: str,
) -> DataFrame:
    """Net each group's positive and negative balances, ordered by `bucket_cols`, then `member_col`.

    Positive balances form the supply queue and negative ones the demand queue; `first` is a row's
    starting offset in its queue. Units are matched until the shorter queue is exhausted: `served`
    is a row's matched quantity and `rest` its remaining balance. `leader` is the group's minimum
    member ID.

    Prefix sums are computed per bucket and offset by the totals of earlier buckets, so no task
    processes a whole group.
    """
    balance = F.col(balance_col)
    quantity = F.abs(balance_col)
    bucket_keys = [*keys, *bucket_cols]
    sides = {
        "_supply": F.greatest(balance, F.lit(0)),
        "_demand": F.greatest(-balance, F.lit(0)),
    }
    supply_demand_df = df.withColumns(sides)
    group_window = Window.partitionBy(*keys)
    bucket_totals_df = supply_demand_df.groupBy(bucket_keys).agg(
        F.min(member_col).alias("leader"), *(F.sum(side).alias(side) for side in sides)
    )
    offsets_df = bucket_totals_df.select(
        *bucket_keys,
        F.min("leader").over(group_window).alias("leader"),
        F.least(*(F.sum(side).over(group_window) for side in sides)).alias("_shorter"),
        *(
            (running_sum(side, keys, bucket_cols) - F.col(side)).alias(f"{side}_ahead")
            for side in sides
        ),
    )
    running_supply, running_demand = (
        F.col(f"{side}_ahead") + running_sum(side, bucket_keys, [member_col])
        for side in sides
    )
    start_offset = (
        F.when(balance > 0, running_supply).otherwise(running_demand) - quantity
    )
    queued_df = supply_demand_df.join(offsets_df, bucket_keys).withColumn(
        "first", start_offset
    )
    matched = F.least(
        quantity, F.greatest(F.col("_shorter") - F.col("first"), F.lit(0))
    )
    remaining = (
        F.when(balance > 0, balance - matched)
        .otherwise(balance + matched)
        .alias("rest")
    )
    return queued_df.select(
        *df.columns, "leader", "first", matched.alias("served"), remaining
    )
