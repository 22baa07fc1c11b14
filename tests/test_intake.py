import csv
import re

import pandas as pd
import pyarrow as pa

from tests.support import assert_same_rows, load
from tracklift.plans import intake
from tracklift.queries.intake import csv_candidate_ingest_job
from tracklift.sources.schemas import BIGINT, DOUBLE, INPUT_TABLES, SCORING_INPUT_SCHEMA
from tracklift.sources.tables import read_table

HEADER = ",".join(SCORING_INPUT_SCHEMA.names)

# Synthetic CSV uploads, most of them deliberately malformed.
UPLOADS = [
    (
        1,
        "plain.csv",
        f"{HEADER}\na,pop,new,recent,none,1e3,.5,2.,+3,-4,0,1,5\n\na,,,,,,,,,,,,",
    ),
    (
        2,
        "quoted.csv",
        f'"track_id"{HEADER[8:]}\r\n"a,""b""","""","", x ,y,"1",1,1,1,"2",1,1,1\r\n\r\n',
    ),
    (
        3,
        "reordered.csv",
        f"note,{','.join(SCORING_INPUT_SCHEMA.names[::-1])}\nhi,1,2,3,4,5,6,7,8,p,q,r,s,t\n",
    ),
    (
        4,
        "numbers.csv",
        f"{HEADER}\na,b,c,d,e,NaN,1d,0x1,\"1,2\",1.0,-,1e,9223372036854775808\na,b\n{',' * 13}\n \n",
    ),
    (5, "short header.csv", f"{HEADER.replace('genre', 'Genre')}\n{',' * 12}"),
    (6, "header only.csv", HEADER),
    (7, "empty.csv", ""),
    (8, "null.csv", None),
]


def parse_number(text: str, data_type):
    if data_type == BIGINT:
        return (
            int(text)
            if re.fullmatch(r"[+-]?\d+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def parse_record(header: list[str], fields: list[str]) -> dict:
    if len(fields) != len(header):
        return {"status": "bad_shape"}
    record = {"status": "ok"}
    for field in SCORING_INPUT_SCHEMA:
        text = fields[header.index(field.name)] or None
        is_number = text and field.dataType in (BIGINT, DOUBLE)
        record[field.name] = parse_number(text, field.dataType) if is_number else text
        if text and record[field.name] is None:
            record["status"] = "bad_number"
    return record


def parse_in_python(uploads, schema: pa.Schema) -> pa.Table:
    records = []
    for file_id, _, content in uploads:
        header, *lines = csv.reader(re.split(r"\r?\n", content or ""))
        if set(SCORING_INPUT_SCHEMA.names) <= set(header):
            records += [
                {"file_id": file_id, "line_no": line_no, **parse_record(header, fields)}
                for line_no, fields in enumerate(lines, 2)
                if fields
            ]
    return pa.Table.from_pylist(records, schema)


def test_csv_ingest_matches_python_csv_parser(spark, sample_dir):
    actual = csv_candidate_ingest_job(spark, sample_dir).toArrow()

    assert_same_rows(
        actual,
        parse_in_python(load(sample_dir, "candidate_files").values, actual.schema),
    )


def test_ingest_separates_candidates_malformed_lines_and_rejected_files(
    table, tmp_path
):
    actual = intake.ingest_uploads(
        table(INPUT_TABLES["candidate_files"].toDDL(), UPLOADS), str(tmp_path)
    ).toArrow()

    assert_same_rows(actual, parse_in_python(UPLOADS, actual.schema))
    assert sorted(load(tmp_path, "candidates").track_id) == ["a", "a", 'a,"b"', "t"]
    assert sorted(load(tmp_path, "unreadable_lines").line) == sorted(
        UPLOADS[3][2].splitlines()[1:]
    )
    missing_cols_by_file = (
        load(tmp_path, "refused_files")
        .set_index("file_id")
        .missing_columns.map(list)
        .to_dict()
    )
    assert missing_cols_by_file == {
        5: ["genre"],
        7: SCORING_INPUT_SCHEMA.names,
        8: SCORING_INPUT_SCHEMA.names,
    }


def test_every_candidate_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    intake.run_candidate_validation(
        read_table(spark, odd_dir, "candidate_tracks"), str(tmp_path)
    )

    valid = load(tmp_path, "valid_candidates")
    rejected = load(tmp_path, "rejected_candidates")
    assert sorted(pd.concat([valid, rejected]).candidate_id) == sorted(
        load(odd_dir, "candidate_tracks").candidate_id
    )
    assert valid.notna().all(axis=None)
    assert len(rejected) and rejected.failed_fields.str.len().min() > 0


def test_rejected_requests_are_quarantined_once_with_their_status(
    spark, odd_dir, tmp_path
):
    validation_df = intake.run_request_validation(
        read_table(spark, odd_dir, "score_requests"), str(tmp_path)
    )

    quarantined = load(tmp_path, "rejected_requests")[
        ["request_id", "status"]
    ].itertuples(index=False, name=None)
    assert sorted(quarantined) == sorted(
        validation_df.where("status != 'ok'").select("request_id", "status").collect()
    )
