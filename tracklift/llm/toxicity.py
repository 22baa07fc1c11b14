"""Toxicity scoring with a weighted lexicon that users can inspect, extend and override.

The lexicon is seeded with a short English term list. Training on labelled documents adds words and stems in their
languages and fits all weights. Scoring takes a single pass over the texts with no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    split,
    substring,
    trim,
    when,
)

from tracklift.functions.numeric import has_variation
from tracklift.llm.blocks import (
    to_list_array,
    apply_block_udf,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    expand_struct,
)
from tracklift.llm.corpus import sanitize_text
from tracklift.llm.lexicon import (
    WILDCARD,
    TermMatcher,
    normalize_text,
    fold_term,
    count_words,
)
from tracklift.llm.training import Adam, sample_labelled_texts, sigmoid
from tracklift.sources.scratch import materialize

# Common English insults and threats, mapped to the log-odds added by one occurrence in a standard-length text.
SEED_TERMS = {
    "asshole*": 4.0,
    "bastard*": 3.0,
    "cretin*": 3.0,
    "dumb": 1.5,
    "dumbass*": 4.0,
    "go to hell": 3.0,
    "hate you": 2.0,
    "idiot*": 3.0,
    "imbecile*": 3.0,
    "jerk": 1.5,
    "kill yourself": 6.0,
    "loser*": 2.0,
    "moron*": 3.0,
    "scum*": 3.0,
    "shut up": 1.5,
    "stupid*": 2.0,
}

# Harmless phrases that contain an insult.
SEED_EXCEPTIONS = (
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bin",
    "trash can",
    "winners and losers",
)

# Reference length in words: match counts are scaled by sqrt(STANDARD_LENGTH / length). Linear length normalization
# would let a long harmless quotation mask an insult.
STANDARD_LENGTH = 100

# Smoothing term added to the word count so that a single match does not dominate the score of a short text.
LENGTH_PRIOR = 20

# A candidate word or stem must be at least this many times more frequent in toxic documents than in non-toxic ones.
MIN_RATE_RATIO = 8
STEM_LENGTHS = range(4, 9)

# Regularization: an L1 penalty on increases above the initial weight, and an L2 penalty on deviation from it.
SPARSITY_PENALTY = 0.15
DRIFT_PENALTY = 0.005
FIT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon of words and phrases. A trailing ``*`` matches the term's last word as a prefix."""

    weights: Mapping[str, float] = field(default_factory=lambda: dict(SEED_TERMS))
    exceptions: Sequence[str] = SEED_EXCEPTIONS
    bias: float = -4.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (between 0 and 1) and ``terms`` (the matched terms, normalized and sorted).

        The score is the sigmoid of the bias plus the weighted sum of length-normalized match counts. Matches inside
        an exception phrase are ignored. Null or empty texts are scored on the bias alone.
        """
        weights = self.folded_weights()
        score_fn = partial(
            _score_block, self.matcher(list(weights)), weights, self.bias
        )
        return expand_struct(
            documents,
            apply_block_udf(
                score_fn, "score DOUBLE, terms ARRAY<STRING>", sanitize_text()
            ),
        )

    def folded_weights(self) -> dict[str, float]:
        """Return weights keyed by normalized term, keeping the highest weight when terms collide."""
        return dict(
            sorted((fold_term(term), weight) for term, weight in self.weights.items())
        )

    def matcher(self, terms: Sequence[str]) -> TermMatcher:
        return TermMatcher(terms, map(fold_term, self.exceptions))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    start: ToxicityModel | None = None,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Extend and refit the initial model ``start`` on a sample of at most ``max_rows`` labelled documents.

    Terms associated with toxic documents are weighted by sparse logistic regression, which gives zero weight to words
    that merely co-occur with insults. Examples are deduplicated by normalized text and label. Returns ``start`` if
    there are no labelled examples.
    """
    start = start or ToxicityModel()
    sample_df = sample_labelled_texts(documents, labels, label, max_rows)
    normalized_df = expand_struct(
        sample_df, apply_block_udf(_normalize_block, "text STRING", "text")
    )
    sample_df = materialize(
        normalized_df.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    initial_weights = start.folded_weights()
    terms = sorted({*initial_weights, *_find_candidate_terms(sample_df)})

    schema = "terms ARRAY<BIGINT>, rates ARRAY<DOUBLE>"
    features_df = expand_struct(
        sample_df,
        apply_block_udf(
            partial(_term_rates_block, start.matcher(terms)), schema, "text"
        ),
    )
    examples = features_df.drop("text").toArrow().sort_by("doc_id")
    if not examples.num_rows:
        return start
    weights, bias = _fit_weights(
        examples,
        np.array([initial_weights.get(term, 0.0) for term in terms]),
        start.bias,
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight},
        start.exceptions,
        bias,
    )


def _find_candidate_terms(sample_df: DataFrame) -> list[str]:
    word_counts_df = materialize(
        sample_df.select(
            "label", explode(array_distinct(split(trim("text"), " "))).alias("word")
        )
        .filter(~col("word").isin("", "#"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    stems = [
        when(
            F.length("word") >= length,
            concat(substring("word", 1, length), lit(WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    meets_rate_ratio = col("toxic") * (total_clean or 0) >= MIN_RATE_RATIO * (
        col("clean") + 0.5
    ) * (total_toxic or 0)
    # Keep a stem only if its words differ at the next character. Otherwise a longer stem or the word is equivalent.
    is_needed = ~col("term").endswith(WILDCARD) | has_variation(
        F.ascii(substring("word", F.length("term"), 1))
    )
    candidates_df = (
        word_counts_df.withColumn("term", explode(array_compact(array("word", *stems))))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            is_needed.alias("is_needed"),
        )
        .filter(col("is_needed") & meets_rate_ratio & (col("toxic") > 1))
    )
    return candidates_df.select("term").toArrow()["term"].to_pylist()


def _fit_weights(
    examples: pa.Table, prior_weights: np.ndarray, prior_bias: float
) -> tuple[list[float], float]:
    """Fit a logistic regression with non-negative weights using projected gradient descent."""
    labels = examples["label"].to_numpy()
    term_lists = examples["terms"].combine_chunks()
    doc_indices = offsets_to_segment_ids(
        sizes_to_offsets(term_lists.value_lengths().to_numpy())
    )
    term_ids = term_lists.flatten().to_numpy()
    rates = examples["rates"].combine_chunks().flatten().to_numpy()

    weights = prior_weights.copy()
    bias = np.array([prior_bias])
    optimizer = Adam({"weights": weights, "bias": bias}, rate=0.2, steps=FIT_STEPS)
    for _ in range(FIT_STEPS):
        errors = (
            sigmoid(
                bias + np.bincount(doc_indices, rates * weights[term_ids], len(labels))
            )
            - labels
        )
        penalty_grad = SPARSITY_PENALTY * (
            (weights > prior_weights) | (prior_weights == 0)
        ) + 2 * DRIFT_PENALTY * (weights - prior_weights)
        weights_grad = (
            np.bincount(term_ids, rates * errors[doc_indices], len(weights))
            + penalty_grad
        )
        optimizer.step(
            {"weights": weights_grad, "bias": errors.sum() + (bias - prior_bias)}
        )
        np.maximum(weights, 0, out=weights)
    return weights.round(2).tolist(), float(bias[0])


def _compute_term_rates(
    matcher: TermMatcher, normalized_texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matched term IDs, their length-normalized counts, and each text's offsets into both arrays."""
    hits_per_text = [sorted(matcher.hits(text).items()) for text in normalized_texts]
    offsets = sizes_to_offsets([len(hits) for hits in hits_per_text])
    term_ids, counts = (
        np.array([hit for hits in hits_per_text for hit in hits], np.int64)
        .reshape(-1, 2)
        .T
    )
    lengths = np.array([count_words(text) + LENGTH_PRIOR for text in normalized_texts])
    return (
        term_ids,
        counts * np.sqrt(STANDARD_LENGTH / lengths[offsets_to_segment_ids(offsets)]),
        offsets,
    )


def _normalize_block(texts: pa.Array) -> dict:
    return {"text": [normalize_text(text) for text in texts.to_pylist()]}


def _term_rates_block(matcher: TermMatcher, folded: pa.Array) -> dict:
    term_ids, rates, offsets = _compute_term_rates(matcher, folded.to_pylist())
    return {
        "terms": to_list_array(term_ids, offsets),
        "rates": to_list_array(rates, offsets),
    }


def _score_block(
    matcher: TermMatcher, weights: Mapping[str, float], bias: float, texts: pa.Array
) -> dict:
    term_ids, rates, offsets = _compute_term_rates(
        matcher, [normalize_text(text) for text in texts.to_pylist()]
    )
    weighted_sums = sum_segments(
        rates * np.fromiter(weights.values(), np.float64)[term_ids], offsets
    )
    matched_terms = pa.array(list(weights), pa.string()).take(term_ids)
    return {
        "score": sigmoid(bias + weighted_sums),
        "terms": to_list_array(matched_terms, offsets),
    }
