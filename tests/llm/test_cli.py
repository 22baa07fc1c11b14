import pandas as pd
import pytest

from tests.support import load
from tracklift.llm.__main__ import main


@pytest.fixture
def versions(spark, tmp_path) -> str:
    # The password is a dummy value.
    data = {
        "path": ["a", "b"],
        "text": ["one\ntwo", "password=madeupmadeup1"],
        "earlier": ["one", None],
    }
    pd.DataFrame(data).to_parquet(tmp_path / "versions.parquet")
    return str(tmp_path / "versions.parquet")


def test_scan_secrets_reports_matching_rows_and_never_overwrites_ledger(
    versions, tmp_path
):
    command = [
        "scan-secrets",
        versions,
        f"{tmp_path}/ledger",
        "--address",
        "path",
        "--output",
    ]

    main([*command, f"{tmp_path}/leaks.parquet"])

    assert list(load(tmp_path, "leaks").path) == ["b"]
    with pytest.raises(FileExistsError):
        main([*command, f"{tmp_path}/ledger"])


def test_changed_paragraphs_compares_two_text_columns(versions, tmp_path):
    main(
        [
            "changed-paragraphs",
            versions,
            "earlier",
            "text",
            "--output",
            f"{tmp_path}/changes.parquet",
        ]
    )

    assert list(load(tmp_path, "changes").likeness) == [0.5, 0]
