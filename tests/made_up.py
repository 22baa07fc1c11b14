"""Small synthetic input tables, far dirtier than real data: nulls, NaN, ties, duplicates and a skewed track ID."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import NAN
from tracklift.sources.schemas import (
    BIGINT,
    DOUBLE,
    INPUT_TABLES,
    SCORING_INPUT_SCHEMA,
    TEXT,
)

TRACK_IDS = [f"T{i:02d}" for i in range(56)] + ["", " T01", "t01", "É"]

_MONTH_END = datetime(2026, 7, 31, 23, 59, 59)

_VALUES_BY_TYPE = {
    TEXT: ["pop", "pop", "pop", "rock", "Pop", "pop ", "", "民謡", "a=b", "it's", None],
    BIGINT: [0, 0, 1, 3, 3, 17, 250, 4000, -5, None],
    DOUBLE: [0.0, 0.25, 0.25, 0.5, 0.875, 1.0, 1.5, -3.0, 120.5, NAN, None],
}
_VALUES_BY_COLUMN = {
    "t": [0, 0, 0, 1, 1, 2, None],
    "promoted": [0, 0, 0, 1, 1, -1, None],
    "predicted_lift_score": [
        7.0,
        7.0,
        7.0,
        0.0,
        -0.0,
        -12.5,
        3.25,
        90.0,
        41.0,
        NAN,
        None,
    ],
    "promotion_type": [
        "none",
        "homepage",
        "playlist",
        "push_notification",
        "recommendation_slot",
        "Playlist",
        None,
    ],
    "month_index": [-1, 0, 1, 2, 5, 6, 9],
    "event_type": [
        "stream",
        "stream",
        "stream",
        "like",
        "save",
        "share",
        "skip",
        "STREAM",
        " like",
        None,
    ],
    "event_ts": [
        _MONTH_END,
        datetime(2026, 8, 1),
        datetime(2025, 12, 5),
        datetime(2026, 3, 8, 2, 30),
        None,
    ],
    "received_ts": [
        _MONTH_END + timedelta(hours=24, microseconds=offset)
        for offset in (0, 1, -(10**11))
    ],
    "endpoint": ["score", "score", "rank", "rank", "rank", "RANK", None],
    "top_k": [None, None, 1, 2, 10_000, 0, 10_001],
    "min_uplift": [None, 0.0, -1.0, 7.0, NAN],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_row(schema: StructType, **overrides) -> dict:
        pools = {
            field.name: _VALUES_BY_COLUMN.get(field.name)
            or _VALUES_BY_TYPE.get(field.dataType)
            for field in schema
        }
        return {
            name: overrides[name] if name in overrides else rng.choice(pool)
            for name, pool in pools.items()
        }

    def sample_track_id() -> str:
        return TRACK_IDS[0] if rng.random() < 1 / 3 else rng.choice(TRACK_IDS)

    def make_scoring_input() -> dict | None:
        valid_row = {
            field.name: "pop" if field.dataType == TEXT else 1
            for field in SCORING_INPUT_SCHEMA
        }
        return rng.choice(
            [{**valid_row, "track_id": sample_track_id()}] * 10
            + [make_row(SCORING_INPUT_SCHEMA), None]
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    tables = {
        name: [
            make_row(INPUT_TABLES[name], track_id=track_id)
            for track_id in [TRACK_IDS[0], *rng.sample(TRACK_IDS[1:], 54)]
        ]
        for name in (
            "tracks",
            "campaigns",
            "prior_lift_scores",
            "prior_ranking_scores",
            "campaign_observations",
        )
    }
    history = [
        make_row(INPUT_TABLES["engagement_history"], track_id=sample_track_id())
        for _ in range(250)
    ]
    for row in history:
        row["month"] = (
            f"{2026 + row['month_index'] // 12}-{row['month_index'] % 12 + 1:02d}"
        )
    history[0]["month"] = ""
    events = [
        make_row(
            INPUT_TABLES["listening_events"],
            event_id=i,
            track_id=sample_track_id() if i % 20 else None,
        )
        for i in range(400)
    ]
    requests = [
        make_row(
            INPUT_TABLES["score_requests"],
            request_id=i,
            track_list=[make_scoring_input() for _ in range(i % 6)] if i % 11 else None,
        )
        for i in range(70)
    ]
    return {
        **tables,
        "engagement_history": add_duplicates(history),
        "listening_events": add_duplicates(events),
        "score_requests": add_duplicates(requests),
        "candidate_tracks": [
            {
                **(make_scoring_input() or make_row(SCORING_INPUT_SCHEMA)),
                "candidate_id": i,
            }
            for i in range(90)
        ],
        "candidate_files": [],
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def make_confounded_campaign(size: int = 600, seed: int = 3) -> pd.DataFrame:
    """Generate campaign data with a known treatment effect, where popularity increases both promotion and streams."""
    rng = np.random.default_rng(seed)
    popularity = rng.random(size)
    age = rng.random(size)
    genre = rng.choice(["pop", "rock", ""], size)
    promoted = (rng.random(size) < 0.1 + 0.6 * popularity).astype(int)
    treatment_effect = 20 + 60 * (age < 0.4) + 30 * (genre == "pop")
    return pd.DataFrame(
        {
            "track_id": [f"T{i:04d}" for i in range(size)],
            "genre": genre,
            "popularity": np.where(rng.random(size) < 0.01, NAN, popularity),
            "age": age,
            "t": promoted,
            "streams": 50
            + 400 * popularity
            + promoted * treatment_effect
            + rng.normal(0, 4, size),
            "true_ite_streams": treatment_effect.astype(float),
        }
    )
