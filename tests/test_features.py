import math
from itertools import combinations, product

import pytest

from tests.support import NAN, assert_same_rows, load, get_physical_plan
from tracklift.columns import ALL_VIEW_FEATURES, FeatureSet
from tracklift.functions.numeric import sigmoid
from tracklift.operators import cleaning, features, history, scaling
from tracklift.queries import evaluation
from tracklift.queries import features as feature_queries
from tracklift.queries import history as history_queries
from tracklift.sources.schemas import INPUT_TABLES, RAW_TABLES
from tracklift.sources.tables import MissingColumnsError, read_table, read_tables


def test_view_from_raw_tables_matches_joined_feature_tables(spark, odd_dir):
    raw_tables = read_tables(spark, odd_dir, *RAW_TABLES)

    view_df = features.build_training_view_from_raw(*raw_tables)

    assert_same_rows(
        view_df,
        features.training_view(
            features.build_feature_tables(*raw_tables), truth=raw_tables[-1]
        ),
    )
    assert ALL_VIEW_FEATURES.allowed_in(view_df.columns) == ALL_VIEW_FEATURES


def test_merged_stddev_is_numerically_stable_for_large_counts(table):
    rows = [("hit", "m", month, 10**12 + month, 0, 0, 0, 0, 0.5) for month in range(3)]

    trailing_df = history.compute_trailing_features(
        table(INPUT_TABLES["engagement_history"].toDDL(), rows), [3]
    )

    assert [
        row.streams_std for row in trailing_df.orderBy("month_index").collect()
    ] == pytest.approx([0, 0.5**0.5, 1])


def test_history_summary_avoids_sort_and_is_exact_for_extreme_counts(table):
    points_by_track = {
        "huge": [(3, 2**63 - 1), (3, 2**63 - 2), (-(10**18), 2**63 - 1)],
        "negative": [(-2, -(2**63)), (-2, -1), (0, -7), (1, None)],
        "none": [(0, None)],
    }
    rows = [
        (track, "m", *point, 0, 0, 0, 0, 0.5)
        for track, points in points_by_track.items()
        for point in points
    ]

    summaries = history.summarize_history(
        table(INPUT_TABLES["engagement_history"].toDDL(), rows)
    )

    assert "Sort" not in get_physical_plan(summaries)
    for track, summary in summaries.collect():
        non_null = [point for point in points_by_track[track] if point[1] is not None]
        assert (summary.earliest, summary.latest) == (
            min(non_null, default=None),
            max(non_null, default=None),
        )


def test_history_summary_avoids_decimal_arithmetic_for_typical_values(
    table, monkeypatch
):
    # With this span, any of these rows would overflow a decimal.
    monkeypatch.setattr(history, "_COUNT_SPAN", 10**37)
    points = [(202601, 9), (202601, 7), (202606, 0), (202606, 10**12)]
    rows = [("hit", "m", *point, 0, 0, 0, 0, 0.5) for point in points]

    summary = (
        history.summarize_history(
            table(INPUT_TABLES["engagement_history"].toDDL(), rows)
        )
        .first()
        .summary
    )

    assert (summary.earliest, summary.latest) == (min(points), max(points))


def test_month_and_count_ordering_is_preserved_across_long_packing_limits(table):
    months = [-(2**23) - 1, -(2**23), -1, 0, 2**23 - 1, 2**23, None]
    counts = [-1, 0, 2**40 - 1, 2**40, None]
    points_by_track = {
        str(pair): pair for pair in combinations(product(months, counts), 2)
    }
    rows = [
        (track, "m", *point, 0, 0, 0, 0, 0.5)
        for track, points in points_by_track.items()
        for point in points
    ]

    summaries = dict(
        history.summarize_history(
            table(INPUT_TABLES["engagement_history"].toDDL(), rows)
        ).collect()
    )

    for track, points in points_by_track.items():
        non_null = [point for point in points if None not in point]
        summary = summaries[track]
        assert (summary.earliest, summary.latest) == (
            min(non_null, default=None),
            max(non_null, default=None),
        )


def test_monthly_control_totals_include_all_rows(spark, odd_dir):
    by_month = load(odd_dir, "engagement_history").groupby("month")

    actual = (
        history.compute_monthly_control_totals(
            read_table(spark, odd_dir, "engagement_history")
        )
        .toPandas()
        .set_index("month")
    )

    assert actual.row_count.to_dict() == by_month.size().to_dict()
    assert actual.track_count.to_dict() == by_month.track_id.nunique().to_dict()
    assert (
        actual[list(history.COUNT_COLUMNS)].to_dict()
        == by_month[list(history.COUNT_COLUMNS)].sum().to_dict()
    )


def test_training_set_excludes_latent_columns(table):
    latent_cols = [
        "propensity_score",
        "true_ite_x",
        "control_y",
        "treatment_y",
        "observed_outcome_y",
        "_tau",
    ]
    schema = f"track_id STRING, t INT, streams INT, age INT, {', '.join(f'{name} INT' for name in latent_cols)}"
    df = table(schema, [("a", 1, 2, 3, *[0] * len(latent_cols))])

    assert features.build_training_set(
        df, FeatureSet(numeric=(*latent_cols, "age", "absent"))
    ).collect() == [("a", 1, 2.0, 3)]
    assert features.drop_latent_columns(df).columns == [
        "track_id",
        "t",
        "streams",
        "age",
    ]
    with pytest.raises(MissingColumnsError, match="t, streams"):
        features.build_training_set(df.drop("t", "streams"), FeatureSet())


def test_quality_score_uses_defaults_for_missing_columns_but_not_missing_values(table):
    df = table("track_id STRING, completion_rate DOUBLE", [("a", 1.0), ("b", NAN)])

    quality = dict(
        features.build_ranking_matrix(df)
        .select("track_id", "track_quality_score")
        .collect()
    )

    assert quality == pytest.approx({"a": 0.4 + 0.3 * 0.05 + 0.3 * 0.5, "b": 0})


def test_constant_and_empty_columns_normalize_to_zero(table):
    df = table(
        "same DOUBLE, none DOUBLE", [(0.1, None)] * 23 + [(NAN, NAN)]
    ).repartition(5)

    scales = scaling.fit_scales(df, ["same", "none"])

    assert [(scale.mean, scale.std) for scale in scales.values()] == [
        (0.1, 1),
        (None, 1),
    ]
    assert set(
        scaling.with_normalized(df, scales)
        .select("same_normalized", "none_normalized")
        .collect()
    ) == {(0, 0)}


def test_reset_unpromoted_attributes_is_idempotent(spark, odd_dir):
    first_pass_df = cleaning.reset_unpromoted_attributes(
        read_table(spark, odd_dir, "campaigns")
    ).drop("was_cleared")

    second_pass_df = cleaning.reset_unpromoted_attributes(first_pass_df)

    assert second_pass_df.where("was_cleared").isEmpty()
    assert_same_rows(second_pass_df.drop("was_cleared"), first_pass_df)


def test_propensities_can_be_calibrated_from_logits(table):
    df = table("id INT, logit DOUBLE", [(1, 0.0), (2, 900.0), (3, -math.inf), (4, NAN)])

    calibrated = (
        cleaning.with_calibrated_propensity(df, sigmoid("logit"))
        .orderBy("id")
        .collect()
    )

    assert [row.calibrated_propensity for row in calibrated] == pytest.approx(
        [0.25, 0.5, 0.02, None]
    )


@pytest.mark.parametrize(
    "query",
    [
        feature_queries.ranking_feature_matrix,
        feature_queries.propensity_calibration,
        history_queries.monthly_feature_backfill,
        history_queries.event_rates_by_segment,
        evaluation.qini_by_genre,
    ],
)
def test_physical_plans_have_no_python_udfs_or_cross_joins(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))

    assert not any(
        node in plan
        for node in ("Python", "Arrow", "CartesianProduct", "NestedLoopJoin")
    )


def test_event_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    scan = get_physical_plan(
        history_queries.approx_monthly_listeners(spark, tiny_dir)
    ).partition("FileScan")[2]

    assert "player_info" not in scan
    assert "PushedFilters: [IsNotNull" in scan
