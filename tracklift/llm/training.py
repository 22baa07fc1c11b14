"""Shared training utilities for the lightweight classifiers: bounded sampling of labelled rows and gradient descent."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tracklift.llm.corpus import sanitize_text

Parameters = dict[str, np.ndarray]


def bounded_sample(df: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, either overall or for each value of the low-cardinality column ``per``.

    Rows with the lowest hashes are selected, so the sample is independent of row order and partitioning. A hash
    threshold prefilters the input to about twice the sample size before the rows are shuffled.
    """
    hashed_df = df.select(
        struct(*df.columns).alias("row"),
        (col(per) if per else lit(0)).alias("stratum"),
        shiftrightunsigned(xxhash64(*df.columns), 1).alias("draw"),
    )
    stratum_counts_df = hashed_df.groupBy("stratum").count()
    row_number = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return (
        hashed_df.join(broadcast(stratum_counts_df), "stratum")
        .filter(col("draw") / 2.0**63 * col("count") <= 2 * max_rows + 20)
        .distinct()
        .withColumn("position", row_number)
        .filter(col("position") <= max_rows)
        .select("row.*")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Other labels and null IDs are ignored. Rows are deduplicated by ID, keeping the lexicographically smallest text
    and the highest label.
    """
    valid_labels_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(bounded_sample(valid_labels_df, max_rows)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.max("label").alias("label"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters, rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.taken)
            v_hat = self.squares[name] / (1 - 0.99**self.taken)
            self.parameters[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
