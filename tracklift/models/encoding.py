"""One-hot encoding of categorical features and standardization of numeric features.

Categories are matched exactly, and a null or unseen value sets no indicator. Numeric features are standardized with
the training mean and population standard deviation, and missing values are imputed with that mean.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Any

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    try_element_at,
)

from tracklift.columns import FeatureSet
from tracklift.execution import run_concurrently
from tracklift.functions.basics import ColumnOrName, complex_literal, alias_columns
from tracklift.functions.numeric import finite_or_default
from tracklift.operators.scaling import ScalingStats, fit_scales
from tracklift.sources import files
from tracklift.sources.tables import require_columns, write_table

# Temporary column that holds the feature vector during training and scoring.
FEATURES_COLUMN = "_features"

# Use a dense vector for up to this many indicators, and a sparse vector beyond that.
MAX_DENSE_INDICATORS = 64

# A model stores a name and weight per indicator. Higher cardinality implies IDs rather than categories.
MAX_INDICATORS = 1 << 22

# Clip standardized values to this many standard deviations so that no input can overflow a prediction.
_MAX_DEVIATIONS = 1e12


@dataclass(frozen=True)
class TableEncoding:
    """Long-format encoder (one row per feature). Categories stay in a DataFrame, so cardinality is unbounded."""

    categorical: tuple[str, ...]
    indicators: DataFrame
    scales: dict[str, ScalingStats]

    @classmethod
    def fit(cls, rows: DataFrame, features: FeatureSet) -> "TableEncoding":
        indicators = _distinct_indicators(rows, features.categorical)
        return cls(
            features.categorical,
            indicators,
            fit_scales(rows, features.numeric, population=True),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableEncoding":
        metadata = files.read_json(spark, f"{path}/encoding.json")
        indicators = spark.read.schema("feature STRING").parquet(
            f"{path}/categories.parquet"
        )
        return cls(tuple(metadata["categorical"]), indicators, _parse_scales(metadata))

    def save(self, path: str) -> None:
        write_table(self.indicators.orderBy("feature"), f"{path}/categories.parquet")
        scales = {column: asdict(stats) for column, stats in self.scales.items()}
        metadata = {"categorical": self.categorical, "scales": scales}
        files.write_json(
            self.indicators.sparkSession, f"{path}/encoding.json", metadata
        )

    def transform(self, rows: DataFrame, key: str) -> DataFrame:
        """Return ``key``, ``feature`` and ``encoded``, with a row per numeric feature and per active indicator."""
        require_columns(rows, [key, *self.categorical, *self.scales])
        categorical_df = (
            rows.select(
                key, explode(_indicator_names(self.categorical)).alias("feature")
            )
            .join(self.indicators, "feature", "left_semi")
            .select(key, "feature", lit(1.0).alias("encoded"))
        )
        if not self.scales:
            return categorical_df
        numeric_df = rows.select(
            key,
            *(
                stats.standardized(name).alias(name)
                for name, stats in self.scales.items()
            ),
        )
        return categorical_df.unionByName(
            numeric_df.unpivot(key, None, "feature", "encoded")
        )


@dataclass(frozen=True)
class VectorEncoder:
    """Builds the model's feature vector: numeric features first, then the indicators in sorted order.

    With ``clamp``, numeric values are clipped to the training range so that linear models do not extrapolate.
    """

    categorical: tuple[str, ...]
    indicators: tuple[str, ...]
    scales: dict[str, ScalingStats]
    clamp: bool

    @classmethod
    def fit(
        cls, rows: DataFrame, features: FeatureSet, clamp: bool = False
    ) -> "VectorEncoder":
        """Fit an encoder with one indicator per category in ``rows``. Raise if the count exceeds ``MAX_INDICATORS``."""
        if not features.names:
            raise ValueError("There are no features to train on")
        numeric_df = rows.select(
            alias_columns({name: finite_or_default(name) for name in features.numeric})
        )
        indicators_df = _distinct_indicators(rows, features.categorical).limit(
            MAX_INDICATORS + 1
        )
        scales, indicators = run_concurrently(
            rows.sparkSession,
            lambda: fit_scales(numeric_df, features.numeric, population=True),
            lambda: (
                indicators_df.toArrow()["feature"].to_pylist()
                if features.categorical
                else []
            ),
        )
        if len(indicators) > MAX_INDICATORS:
            raise ValueError(
                f"{', '.join(features.categorical)} have over {MAX_INDICATORS} values, too many to encode"
            )
        return cls(features.categorical, tuple(sorted(indicators)), scales, clamp)

    @classmethod
    def from_document(cls, metadata: dict[str, Any]) -> "VectorEncoder":
        """Deserialize an encoder from the output of ``dataclasses.asdict``."""
        categorical = tuple(metadata["categorical"])
        indicators = tuple(metadata["indicators"])
        return cls(categorical, indicators, _parse_scales(metadata), metadata["clamp"])

    @property
    def features(self) -> FeatureSet:
        return FeatureSet(self.categorical, tuple(self.scales))

    @property
    def columns(self) -> list[str]:
        """The input columns."""
        return list(self.features.names)

    @property
    def slots(self) -> list[str]:
        """The feature name of each vector element."""
        return [*self.scales, *self.indicators]

    @property
    def slot_columns(self) -> list[str]:
        """The source column of each vector element."""
        return [*self.scales, *map(_get_source_column, self.indicators)]

    def transform(
        self, rows: DataFrame, derived: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add ``FEATURES_COLUMN``. Each row is encoded independently, so ``rows`` may be a streaming DataFrame.

        Numeric inputs named in ``derived`` are computed from those expressions instead of read from columns.
        """
        derived = derived or {}
        require_columns(rows, [name for name in self.columns if name not in derived])
        scaled = array(
            *(
                self._standardized(derived.get(name, name), stats)
                for name, stats in self.scales.items()
            )
        )
        # Round to single precision to drop the low-order bits, which vary with upstream summation order.
        scaled = scaled.cast("array<float>").cast("array<double>")
        if len(self.indicators) <= MAX_DENSE_INDICATORS:
            one_hot = [
                _one_hot_encode(column, list(names))
                for column, names in groupby(self.indicators, _get_source_column)
            ]
            return with_features(
                rows, array_to_vector(concat(scaled, *one_hot)), len(self.slots)
            )
        df = rows.withColumns(
            {
                "_numbers": array_to_vector(scaled),
                "_names": _indicator_names(self.categorical),
            }
        )
        df = CountVectorizerModel.from_vocabulary(
            list(self.indicators), "_names", "_flags"
        ).transform(df)
        widths = {"_numbers": len(self.scales), "_flags": len(self.indicators)}
        return assemble_features(df, widths).drop("_names", *widths)

    def _standardized(self, column: ColumnOrName, stats: ScalingStats) -> Column:
        if stats.mean is None:
            return lit(0.0)
        margin = _MAX_DEVIATIONS * stats.std
        low, high = (
            (stats.minimum, stats.maximum)
            if self.clamp
            else (stats.mean - margin, stats.mean + margin)
        )
        clipped = least(
            greatest(finite_or_default(column, stats.mean), lit(low)), lit(high)
        )
        return (clipped - stats.mean) * (1 / stats.std)


def with_features(rows: DataFrame, vector: Column, width: int) -> DataFrame:
    """Set ``FEATURES_COLUMN`` to ``vector``, with size metadata so estimators do not run a job to infer it."""
    return rows.withColumn(FEATURES_COLUMN, vector).withMetadata(
        FEATURES_COLUMN, _vector_metadata(width)
    )


def get_num_features(encoded_df: DataFrame) -> int:
    """Return the vector size that ``with_features`` stored in the column metadata."""
    return encoded_df.schema[FEATURES_COLUMN].metadata["ml_attr"]["num_attrs"]


def assemble_features(rows: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Concatenate vector and integer columns into ``FEATURES_COLUMN``. ``widths`` maps each column to its size."""
    input_columns = [name for name, width in widths.items() if width]
    for name in input_columns:
        rows = rows.withMetadata(name, _vector_metadata(widths[name]))
    assembled_df = VectorAssembler(
        inputCols=input_columns, outputCol="_assembled"
    ).transform(rows)
    return with_features(assembled_df, col("_assembled"), sum(widths.values())).drop(
        "_assembled"
    )


def _vector_metadata(width: int) -> dict[str, Any]:
    return {"ml_attr": {"num_attrs": width}}


def _indicator_names(columns: Sequence[str]) -> Column:
    """Build an array of each row's ``column=value`` indicator names; a null value yields a null element."""
    return array(*(concat(lit(f"{column}="), column) for column in columns)).cast(
        "array<string>"
    )


def _one_hot_encode(column: str, indicators: Sequence[str]) -> Column:
    """One-hot encode a categorical column as a 0/1 array over ``indicators``, using a map lookup.

    One comparison per category would generate a method too large for the JVM to compile, leaving scoring interpreted.
    """
    categories = [name.partition("=")[2] for name in indicators]
    lookup = {
        category: [float(value == category) for value in categories]
        for category in categories
    }
    one_hot = try_element_at(
        complex_literal(lookup, "map<string, array<double>>"),
        col(column).cast("string"),
    )
    return coalesce(one_hot, array_repeat(lit(0.0), len(categories)))


def _get_source_column(indicator: str) -> str:
    return indicator.partition("=")[0]


def _distinct_indicators(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.select(explode(_indicator_names(columns)).alias("feature"))
        .dropna()
        .distinct()
    )


def _parse_scales(metadata: dict[str, Any]) -> dict[str, ScalingStats]:
    return {
        column: ScalingStats(**stats) for column, stats in metadata["scales"].items()
    }
