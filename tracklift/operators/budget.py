"""Greedy allocation of a fixed promotion budget by expected incremental streams per dollar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, rint, when

from tracklift.execution import run_concurrently
from tracklift.functions.basics import constant
from tracklift.functions.numeric import finite_or_default, total
from tracklift.operators.ordering import with_running_totals
from tracklift.operators.quantiles import compute_order_statistics
from tracklift.sources.scratch import materialize


def allocate_budget(
    campaigns_df: DataFrame, lift_scores_df: DataFrame, budget_usd: float | None = None
) -> DataFrame:
    """Rank tracks with positive lift by ``lift_per_usd``, adding running totals and an ``is_funded`` flag.

    A track's cost is its campaign budget rounded up to whole dollars; missing costs are imputed with the median.
    ``budget_usd`` defaults to the total cost of the promoted campaigns. Funding stops at the first track that would
    exceed the budget. The result is empty if no campaign has a valid cost.
    """
    campaign_budget = finite_or_default("promotion_budget_usd")
    # Avoid F.ceil: it returns a 64-bit integer, whose range a double can exceed.
    rounded_budget = rint(campaign_budget) + (
        rint(campaign_budget) < campaign_budget
    ).cast("double")
    prices_df = campaigns_df.select(
        "track_id", "t", when(campaign_budget > 0, rounded_budget).alias("price")
    )
    price_stats, (total_spend,) = run_concurrently(
        campaigns_df.sparkSession,
        lambda: compute_order_statistics(
            prices_df, ["price"], lambda count: [(count - 1) // 2]
        )["price"],
        prices_df.filter("t = 1").agg(total("price")).first,
    )
    median_price = min(price_stats.at.values(), default=None)
    total_budget = constant(total_spend if budget_usd is None else budget_usd)

    lifts_df = lift_scores_df.select(
        "track_id", finite_or_default("predicted_lift_score").alias("lift")
    ).filter("lift > 0")
    costs_df = prices_df.select(
        "track_id", coalesce("price", constant(median_price)).alias("cost_usd")
    ).dropna()
    candidates_df = materialize(
        costs_df.join(lifts_df, "track_id").withColumn(
            "lift_per_usd", col("lift") / col("cost_usd")
        )
    )
    return with_running_totals(
        candidates_df, "lift_per_usd", ["cost_usd", "lift"]
    ).select(
        "track_id",
        col("k").alias("roi_rank"),
        "cost_usd",
        "lift_per_usd",
        col("running_cost_usd").alias("cumulative_cost_usd"),
        col("running_lift").alias("cumulative_lift"),
        total_budget.alias("budget_usd"),
        (col("running_cost_usd") <= total_budget).alias("is_funded"),
    )
