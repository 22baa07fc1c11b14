"""Per-document and per-position language identification with a byte-level recurrent network.

The network is trained on a bounded sample, and inference runs in each task without a shuffle. Texts are processed in
full as consecutive windows, so the cost per byte does not depend on text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
)

from tracklift.llm import gru
from tracklift.llm.blocks import (
    apply_block_udf,
    sizes_to_offsets,
    sum_segments,
    expand_struct,
)
from tracklift.llm.corpus import temp_column_name, sanitize_text
from tracklift.llm.training import Parameters, bounded_sample

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 1024

# A column with more distinct labels than this is not a language column and would make the sample size unbounded.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    parameters: Parameters

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score``, and ``probabilities`` in the order of ``languages``.

        Probabilities are averaged over all bytes of ``text``, and ties resolve to the first language. Text that is
        null or has no letters is labeled ``und`` with score 0, as is all text if the model learned no languages.
        """
        return expand_struct(documents, self._prediction())

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.4,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep documents predicted as one of ``languages`` (any by default) with a score of at least ``min_score``.

        The input columns are preserved. If the model learned no languages and none are requested, only documents
        without letters are dropped.
        """
        if not languages and self.languages == [UNDETERMINED]:
            return documents.filter(sanitize_text().rlike(LETTER_PATTERN))
        prediction_col = temp_column_name("prediction")
        target_languages = [
            language
            for language in languages or self.languages
            if language != UNDETERMINED
        ]
        is_identified = col(prediction_col)["lang_pred"].isin(target_languages) & (
            col(prediction_col)["score"] >= min_score
        )
        return (
            documents.withColumn(prediction_col, self._prediction())
            .filter(is_identified)
            .drop(prediction_col)
        )

    def segment(self, documents: DataFrame) -> DataFrame:
        """Add ``segments``: runs of code points (``start``, ``end``, ``lang``) with the same predicted language.

        Segments cover the whole text and show where the language changes. Null or empty text has no segments.
        """
        schema = "segments ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"
        return expand_struct(
            documents, apply_block_udf(self._segment, schema, sanitize_text())
        )

    def _prediction(self) -> Column:
        return apply_block_udf(
            self._pool,
            "lang_pred STRING, score DOUBLE, probabilities ARRAY<DOUBLE>",
            sanitize_text(),
        )

    def _probabilities(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, windows.shape[1] or 1, WINDOWS_PER_BATCH):
            yield gru.predict_position_probabilities(
                self.parameters, windows[:, start : start + WINDOWS_PER_BATCH]
            )

    def _pool(self, texts: pa.Array) -> dict:
        windows, offsets = split_into_windows(texts.cast(pa.binary()).to_pylist())
        window_sums = np.hstack(
            [batch.sum(axis=0) for batch in self._probabilities(windows)]
        )
        text_sums = sum_segments(window_sums.T, offsets, np.float64)
        probabilities = text_sums / np.maximum(
            text_sums.sum(axis=1, keepdims=True), 0.5
        )
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions[
            ~pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = UNDETERMINED
        probabilities[predictions == UNDETERMINED] = 0
        return {
            "lang_pred": predictions,
            "score": probabilities.max(axis=1),
            "probabilities": probabilities.tolist(),
        }

    def _segment(self, texts: pa.Array) -> dict:
        windows, offsets = split_into_windows(texts.cast(pa.binary()).to_pylist())
        labels = np.hstack(
            [batch.argmax(axis=1) for batch in self._probabilities(windows)]
        ).T
        is_char_start = ((windows & 0xC0 != 0x80) & (windows != gru.PADDING)).T
        segments = []
        for start_window, end_window in zip(offsets, offsets[1:]):
            char_labels = labels[start_window:end_window][
                is_char_start[start_window:end_window]
            ]
            boundaries = np.flatnonzero(
                np.diff(char_labels, prepend=-1, append=-1)
            ).tolist()
            segments.append(
                [
                    (start, end, self.languages[char_labels[start]])
                    for start, end in zip(boundaries, boundaries[1:])
                ]
            )
        return {"segments": segments}


def fit_language_model(
    documents: DataFrame,
    max_rows_per_language: int = 2_000,
    windows_per_row: int = 4,
    units: int = 12,
    steps: int = 240,
    batch_size: int = 64,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Rows with a null language or no letters are ignored.

    Samples at most ``max_rows_per_language`` rows per language. Each row contributes a passage of
    ``windows_per_row`` windows, at an offset derived from the text's hash. Duplicate texts count once.
    """
    if documents.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    passage_bytes = windows_per_row * WINDOW_BYTES
    num_offsets = greatest(octet_length("text") - passage_bytes + 1, lit(1))
    passage = substring(
        col("text").cast("binary"), pmod(F.hash("text"), num_offsets) + 1, passage_bytes
    )
    passages = (
        documents.select(col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(col("lang").isNotNull())
        .select(
            "lang", when(col("text").rlike(LETTER_PATTERN), passage).alias("passage")
        )
    )
    # Rows without letters deduplicate to one null passage per language. Dropping it after sampling lets the rows be
    # counted without reading their text.
    sample = (
        bounded_sample(passages, max_rows_per_language, per="lang")
        .toArrow()
        .drop_null()
    )
    if not sample.num_rows:
        return LanguageModel(
            [UNDETERMINED], gru.init_parameters(1, 1, np.random.default_rng(seed))
        )

    sample = sample.sort_by([("lang", "ascending"), ("passage", "ascending")])
    encoded = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded.dictionary.to_pylist()
    windows, offsets = split_into_windows(sample["passage"].to_pylist())
    labels = np.repeat(encoded.indices.to_numpy(), np.diff(offsets))
    return LanguageModel(
        languages,
        gru.train(windows, labels, len(languages), units, steps, batch_size, seed),
    )


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded windows of shape (time, window), along with the offsets of each text's windows."""
    padded = [
        text + bytes([gru.PADDING]) * (-len(text) % WINDOW_BYTES) for text in texts
    ]
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
    return windows.T.copy(), sizes_to_offsets(
        [len(text) // WINDOW_BYTES for text in padded]
    )
