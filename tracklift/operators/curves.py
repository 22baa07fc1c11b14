"""Cumulative curves over score-ranked rows, with the area metrics and cutoffs derived from them.

The inputs are scanned several times; see ``with_running_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, max_by, try_divide, when

from tracklift.columns import CAMPAIGN_LABELS, LabelColumns
from tracklift.functions.numeric import nan_to_null, coalesce_zero, integer_divide
from tracklift.operators.ordering import with_running_totals, with_bucket
from tracklift.operators.quantiles import compute_approximate_quantiles
from tracklift.sources.tables import create_small_dataframe

CHART_POINTS = 1000

# Avoids division by zero in the normalized AUUC when the model's area equals the random baseline's.
AUUC_EPSILON = 1e-8

# Each point's contribution to the area under the uplift curve and to the area above the random baseline.
AREA_TERMS = ("area", "area_over_random")

_ARM_TERMS = ("treated", "treated_outcome", "control_outcome")


def compute_uplift_curve(
    rows: DataFrame,
    score: str,
    labels: LabelColumns = CAMPAIGN_LABELS,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the observed uplift among the top ``k`` rows by score, for every ``k``.

    All ``rows`` must have a valid treatment and outcome. ``observed_uplift`` is the difference in mean outcome between
    the arms in the top ``k`` (0 while either arm is empty), ``cumulative_uplift`` is ``k`` times that, and
    ``random_uplift`` is the linear baseline to the curve's last point.
    Running totals of the extra columns in ``sums`` are computed in the same shuffle.
    """
    k, n = col("k"), col("n")
    observed_uplift = _arm_mean_difference("running", k)
    cumulative_uplift = k * observed_uplift
    random_uplift = k * _arm_mean_difference("total", n)
    # Trapezoidal rule on evenly spaced points: equal weights, except that the two endpoints get half.
    weight = ((k > 1).cast("double") + (k < n).cast("double")) / 2 / n
    return with_running_totals(
        _with_arm_terms(rows, labels), score, [*_ARM_TERMS, *sums], by
    ).withColumns(
        {
            "fraction": k / n,
            "treated_count": col("running_treated"),
            "control_count": k - col("running_treated"),
            "observed_uplift": observed_uplift,
            "cumulative_uplift": cumulative_uplift,
            "random_uplift": random_uplift,
            "area": cumulative_uplift * weight,
            "area_over_random": (cumulative_uplift - random_uplift) * weight,
        }
    )


def curve_area_aggs() -> list[Column]:
    """Return the uplift curve aggregates ``qini`` (area above the random baseline) and ``auuc_normalized``."""
    qini = F.sum("area_over_random")
    area = F.sum("area")
    normalizer = when(area == 0, 1.0).otherwise(
        area - max_by("cumulative_uplift", "k") / 2
    )
    return [
        coalesce_zero(qini).alias("qini"),
        coalesce_zero(qini / (F.abs(normalizer) + AUUC_EPSILON)).alias(
            "auuc_normalized"
        ),
    ]


def uplift_at_percent_agg(percent: int) -> Column:
    """Return an uplift curve aggregate for the observed uplift in the top ``percent`` of tracks."""
    return coalesce_zero(
        F.max(when(col("k") == _targeted_count(percent), col("observed_uplift")))
    )


def select_points_at_percents(
    curve_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Select the curve point at each ``top_percent``. The track count is rounded down, with a minimum of one."""
    return (
        curve_df.filter(col("k").isin(*map(_targeted_count, percents)))
        .withColumn("top_percent", explode(lit(list(percents))))
        .filter(col("k") == _targeted_count(col("top_percent")))
    )


def downsample_curve(
    curve_df: DataFrame,
    values: Sequence[str],
    by: Sequence[str] = (),
    terms: Sequence[str] = (),
) -> DataFrame:
    """Return exact ``k``, ``n`` and ``values`` at up to 1,000 evenly spaced points per curve, including the last.

    ``terms`` are summed over the rows since the previous point, so additive metrics can be computed from the result.
    """
    bucket = integer_divide(CHART_POINTS * (col("k") - 1), col("n")).alias("_stretch")
    last_value_aggs = [max_by(name, "k").alias(name) for name in ("k", "n", *values)]
    return (
        curve_df.groupBy(*by, bucket)
        .agg(*last_value_aggs, *(F.sum(name).alias(name) for name in terms))
        .drop("_stretch")
    )


def cumulative_true_lift(truth: str = CAMPAIGN_LABELS.truth) -> Column:
    """Return the cumulative true effect divided by the total track count. Requires running totals of ``truth``."""
    return col(f"running_{truth}") / col("n")


def compute_true_lift_curve(
    rows: DataFrame, score: str, truth: str = CAMPAIGN_LABELS.truth
) -> DataFrame:
    """Compute the ground-truth effect captured by the top ``k`` tracks by score, for every ``k``."""
    ranked_df = with_running_totals(rows.dropna(subset=truth), score, [truth])
    return ranked_df.withColumns(
        {
            "fraction": col("k") / col("n"),
            "cumulative_true_lift": cumulative_true_lift(truth),
        }
    )


def compute_uplift_by_score_cutoff(
    rows: DataFrame, score: str, labels: LabelColumns = CAMPAIGN_LABELS
) -> DataFrame:
    """Compute the uplift curve at each approximate score percentile, using two aggregations and no global sort.

    Only the ``min_score`` cutoff is approximate. The metrics are exact for the tracks at or above it.
    """
    scored_df = (
        _with_arm_terms(rows, labels)
        .select(nan_to_null(score).alias("score"), *_ARM_TERMS)
        .dropna(subset="score")
    )
    quantiles = (
        compute_approximate_quantiles(scored_df, ["score"], range(100))
        .filter("value_count > 0")
        .collect()
    )
    cutoffs_df = create_small_dataframe(
        rows.sparkSession,
        [
            {
                "top_percent": 100 - r.percentile,
                "row_count": r.value_count,
                "min_score": r.estimate,
            }
            for r in quantiles
        ],
        "top_percent INT, row_count BIGINT, min_score DOUBLE",
    )
    bucket_totals_df = (
        with_bucket(
            scored_df, "score", sorted(row.estimate for row in quantiles), "cutoffs_met"
        )
        .groupBy((101 - col("cutoffs_met")).alias("top_percent"))
        .agg(
            F.count("*").alias("tracks"),
            *(F.sum(name).alias(name) for name in _ARM_TERMS),
        )
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(Window.orderBy("top_percent"))
        for name in ("tracks", *_ARM_TERMS)
    }
    targeted = col("running_tracks")
    uplift = targeted * _arm_mean_difference("running", targeted)
    return (
        cutoffs_df.join(bucket_totals_df, "top_percent", "left")
        .withColumns(running_totals)
        .select(
            *cutoffs_df.columns,
            targeted.alias("targeted"),
            uplift.alias("cumulative_uplift"),
        )
    )


def _with_arm_terms(rows: DataFrame, labels: LabelColumns) -> DataFrame:
    is_treated = col(labels.treatment) == 1
    outcome = col(labels.outcome).cast("double")
    return rows.withColumns(
        {
            "treated": when(is_treated, 1).otherwise(0),
            "treated_outcome": when(is_treated, outcome).otherwise(0.0),
            "control_outcome": when(is_treated, 0.0).otherwise(outcome),
        }
    )


def _arm_mean_difference(sums: str, count: Column) -> Column:
    """Return the treated mean minus the control mean over ``count`` rows, from the ``running`` or ``total`` sums."""
    treated_count = col(f"{sums}_treated")
    treated_mean = try_divide(f"{sums}_treated_outcome", treated_count)
    control_mean = try_divide(f"{sums}_control_outcome", count - treated_count)
    return coalesce_zero(treated_mean - control_mean)


def _targeted_count(percent: Column | int) -> Column:
    return greatest(integer_divide(col("n") * percent, 100), lit(1))
