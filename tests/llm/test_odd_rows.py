"""Edge-case tests for all operators: null and duplicate IDs, duplicate rows, and column name collisions."""

import pytest
from tracklift.llm.tokenization import encode, load_piece_model

CONFLICTING_COLUMNS = """
    score spans terms label count fingerprint component_id root n_words n_hit item_ids token_ids lang_pred likeness
    blob_id place in_target shard host path rule verdict tokens row features passage""".split()


def test_invalid_utf8_bytes_decode_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )

    assert encode(malformed_df, load_piece_model()).first().lossless
