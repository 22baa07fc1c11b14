"""Write feature importance reports for trained models."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tracklift.models import explain
from tracklift.models.encoding import VectorEncoder
from tracklift.models.learners import LiftModel
from tracklift.models.regressors import Regressor
from tracklift.sources import files
from tracklift.sources.tables import get_table_path, write_table

TOP_FEATURE_COUNT = 5

IMPORTANCE_TABLE = "feature_importance"
TOP_FEATURES_KEY = f"feature_importance_top{TOP_FEATURE_COUNT}"
IMPORTANCE_MEASURE = "share of the squared error removed in training"


def write_feature_importance(
    spark: SparkSession,
    encoder: VectorEncoder,
    parts: Mapping[str, Regressor],
    output_dir: str,
) -> DataFrame:
    """Write and return each sub-model's feature importances, and write the JSON read by ``build_report_sections``.

    The report uses the treated arm's outcome model, falling back to the first sub-model in ``parts``.
    """
    importance_df = explain.compute_feature_importances(spark, encoder, parts)
    part_key = "treated" if "treated" in parts else next(iter(parts))
    part_name = explain.PART_NAMES.get(part_key, part_key)
    top_features_df = importance_df.filter(
        (importance_df.part == part_name)
        & (importance_df.importance_rank <= TOP_FEATURE_COUNT)
    )
    sections = {
        TOP_FEATURES_KEY: {
            row.feature: row.importance for row in top_features_df.collect()
        },
        "feature_importance_method": {"part": part_name, "measure": IMPORTANCE_MEASURE},
    }
    files.write_json(spark, f"{output_dir}/{TOP_FEATURES_KEY}.json", sections)
    return write_table(
        importance_df.coalesce(1), get_table_path(output_dir, IMPORTANCE_TABLE)
    )


def explain_saved_model(
    spark: SparkSession, model_path: str, output_dir: str
) -> DataFrame:
    """Run ``write_feature_importance`` for the lift model at ``model_path``, without retraining or scanning data."""
    model = LiftModel.load(spark, model_path)
    return write_feature_importance(spark, model.encoder, model.regressors, output_dir)


def build_report_sections(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the top five features and their importance measure from ``output_dir`` for the evaluation report."""
    return files.read_json(spark, f"{output_dir}/{TOP_FEATURES_KEY}.json")
