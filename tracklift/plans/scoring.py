"""Batch scoring and ranking of candidate files with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from tracklift.execution import logged
from tracklift.functions.engagement import meets_min_lift
from tracklift.models.learners import LiftModel
from tracklift.models.scoring import score_candidates
from tracklift.operators.ordering import score_desc_order, get_top_n
from tracklift.operators.validation import DEFAULT_TOP_K
from tracklift.sources.schemas import build_model_input_schema
from tracklift.sources.scratch import materialize
from tracklift.sources.tables import (
    get_available_columns,
    read_by_suffix,
    require_safe_to_overwrite,
    write_table,
)

_LIFT_COLUMN = "incremental_lift"


@logged("Candidate scoring")
def score_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    min_uplift: float = 0.0,
) -> DataFrame:
    """Write and return each candidate's predicted engagement with and without promotion, sorted by descending lift.

    A ``min_uplift`` of 0 or less disables filtering, so negative lifts are included.
    """
    scores = _score_input(spark, input_path, model_path)
    require_safe_to_overwrite(spark, output_path, [input_path, model_path])
    # A global sort reads its input twice, so materialize the scores to run inference only once.
    filtered_scores = materialize(scores).filter(
        meets_min_lift(_LIFT_COLUMN, min_uplift)
    )
    return write_table(
        filtered_scores.orderBy(
            *score_desc_order(_LIFT_COLUMN, _get_id_columns(scores))
        ),
        output_path,
    )


@logged("Candidate ranking")
def rank_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    top_k: int = DEFAULT_TOP_K,
    min_uplift: float = 0.0,
) -> DataFrame:
    """Write and return the ``top_k`` candidates by predicted lift, with their ``rank``.

    A positive ``min_uplift`` filters out candidates below that threshold, which may leave fewer than ``top_k`` rows.
    """
    if top_k < 1:
        raise ValueError(f"top_k must be at least 1, not {top_k}")
    scores = _score_input(spark, input_path, model_path)
    require_safe_to_overwrite(spark, output_path, [input_path, model_path])
    ranked = get_top_n(
        scores, _LIFT_COLUMN, top_k, "rank", _get_id_columns(scores)
    ).filter(meets_min_lift(_LIFT_COLUMN, min_uplift))
    return write_table(ranked.select("rank", *scores.columns), output_path)


def _score_input(spark: SparkSession, input_path: str, model_path: str) -> DataFrame:
    """Score a Parquet or CSV input, which must contain ``track_id`` and the model's feature columns."""
    model = LiftModel.load(spark, model_path)
    schema = build_model_input_schema("candidate_tracks", model.encoder.features)
    return score_candidates(model, read_by_suffix(spark, input_path, schema))


def _get_id_columns(scores: DataFrame) -> list[str]:
    return get_available_columns(scores, ["track_id", "candidate_id"])
