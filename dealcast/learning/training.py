"""Training data preparation for MLlib."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.columns import as_column_names
from dealcast.sources.scratch import checkpoint

FEATURES = "features"
PREDICTION = "prediction"

# Tree learners store a four-byte cell per row and feature, even for sparse vectors, plus per-row overhead.
MAX_CELLS_PER_PARTITION = 16_000_000
OVERHEAD_CELLS_PER_ROW = 64
# Tables below that limit are still split into this many partitions if they have enough rows.
SMALL_TABLE_PARTITIONS = 8


class NoTrainingRowsError(ValueError):
    """Raised when there are no rows to train on."""


def _as_category_index(column: str, size: int, alias: str) -> Column:
    """Map null to an extra category, which the encoder drops. Declaring the cardinality saves MLlib a scan."""
    nominal_attr = {"type": "nominal", "num_vals": size + 1}
    return F.coalesce(column, F.lit(size)).alias(
        alias, metadata={"ml_attr": nominal_attr}
    )


def _as_vector(column: str, size: int, alias: str) -> Column:
    return F.col(column).alias(alias, metadata={"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector inputs: numeric columns, category indices to one-hot encode, and vectors, with their sizes."""

    numbers: Sequence[str] = ()
    one_hot: Mapping[str, int] = field(default_factory=dict)
    vectors: Mapping[str, int] = field(default_factory=dict)

    def __add__(self, other: "FeatureLayout") -> "FeatureLayout":
        return FeatureLayout(
            [*self.numbers, *other.numbers],
            {**self.one_hot, **other.one_hot},
            {**self.vectors, **other.vectors},
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the feature vector, sized by the layout so it aligns across tables. Null categories encode as zeros."""
        index_cols = {
            f"_slot_{name}": (name, size) for name, size in self.one_hot.items() if size
        }
        vector_cols = {
            f"_vector_{name}": (name, size)
            for name, size in self.vectors.items()
            if size
        }
        prepared_df = df.select(
            "*",
            *(
                _as_category_index(name, size, alias)
                for alias, (name, size) in index_cols.items()
            ),
            *(
                _as_vector(name, size, alias)
                for alias, (name, size) in vector_cols.items()
            ),
        )
        encoded_cols = [f"{alias}_encoded" for alias in index_cols]
        if index_cols:
            encoder = OneHotEncoder(
                inputCols=list(index_cols), outputCols=encoded_cols, dropLast=True
            )
            prepared_df = encoder.fit(prepared_df).transform(prepared_df)
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *encoded_cols, *vector_cols], outputCol=FEATURES
        )
        return assembler.transform(prepared_df).select(*df.columns, FEATURES)


def checkpoint_training_rows(
    df: DataFrame, key: str | Sequence[str], min_rows_per_task: int = 1000
) -> DataFrame:
    """Repartition and sort assembled rows by key for a deterministic layout, then checkpoint them.

    MLlib samples per partition and in row order, so this layout makes training reproducible. The checkpoint
    also keeps an iterative fit from recomputing its features after an executor is lost.
    """
    key_cols = as_column_names(key)
    num_rows = df.count()
    if num_rows == 0:
        raise NoTrainingRowsError("there are no rows to fit on")
    num_cells = num_rows * (
        df.schema[FEATURES].metadata["ml_attr"]["num_attrs"] + OVERHEAD_CELLS_PER_ROW
    )
    min_partitions = min(
        math.ceil(num_rows / min_rows_per_task), SMALL_TABLE_PARTITIONS
    )
    num_partitions = max(math.ceil(num_cells / MAX_CELLS_PER_PARTITION), min_partitions)
    return checkpoint(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
