"""Scores for the approaches to selecting tracks for promotion: two models and three baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tracklift.functions.basics import alias_columns
from tracklift.functions.engagement import budget, engagement_prediction
from tracklift.functions.numeric import nan_to_null
from tracklift.sources.tables import create_small_dataframe

# Maps each approach to the score column it ranks tracks by.
APPROACH_SCORES = {
    "uplift_model": "predicted_lift_score",
    "ranking_model": "ranking_score",
    "historical_streams": "historical_streams",
    "engagement_index": "engagement_index",
    "engagement_prediction": "engagement_prediction",
}
BASELINES = ("historical_streams", "engagement_index", "engagement_prediction")


def join_lift_scores(
    df: DataFrame, lift_scores_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return df.join(
        lift_scores_df.select("track_id", "predicted_lift_score"), "track_id", how
    )


def with_approach_scores(scored_df: DataFrame) -> DataFrame:
    """Add ``engagement_prediction`` and ``budget_usd`` to campaigns that have both model score columns.

    A null or NaN ranking score falls back to the predicted lift and is flagged in ``used_fallback``.
    """
    ranking_score = nan_to_null("ranking_score")
    return scored_df.withColumns(
        {
            "used_fallback": ranking_score.isNull(),
            "ranking_score": coalesce(ranking_score, "predicted_lift_score"),
            "engagement_prediction": engagement_prediction(),
            "budget_usd": budget(scored_df.columns),
        }
    )


def build_score_frame(
    campaigns_df: DataFrame, lift_scores_df: DataFrame, ranking_scores_df: DataFrame
) -> DataFrame:
    """Return the campaigns that have a match in ``lift_scores_df``, with a score column for every approach."""
    ranking_df = ranking_scores_df.select("track_id", "ranking_score")
    return with_approach_scores(
        join_lift_scores(campaigns_df, lift_scores_df).join(
            ranking_df, "track_id", "left"
        )
    )


def unpivot_approaches(
    df: DataFrame, approaches: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to ``id_cols``, ``approach`` and ``score`` so that all approaches can be processed in one shuffle."""
    score_exprs = {
        name: col(APPROACH_SCORES[name]).cast("double") for name in approaches
    }
    return df.select(*id_cols, *alias_columns(score_exprs)).unpivot(
        list(id_cols), None, "approach", "score"
    )


def fill_missing_approaches(
    metrics_df: DataFrame, approaches: Sequence[str]
) -> DataFrame:
    """Return the metrics for ``approaches``, with a row of zeros for each approach that had no tracks."""
    approaches_df = create_small_dataframe(
        metrics_df.sparkSession,
        [{"approach": name} for name in approaches],
        "approach STRING",
    )
    return approaches_df.join(metrics_df, "approach", "left").fillna(0)
