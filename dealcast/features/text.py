"""Features from an ad's title and description."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.features.base import FeatureSet
from dealcast.features.listings import MISSING_TEXT
from dealcast.functions.text import TERM_PATTERN, tokenize
from dealcast.learning.training import FeatureLayout
from dealcast.operators.terms import fit_vocabulary, top_terms

# Russian keywords describing an item's condition: ideal, new, excellent, very, good.
CONDITION_KEYWORDS = (
    "идеальном",
    "новая",
    "новые",
    "новый",
    "отличное",
    "отличном",
    "очень",
    "хорошее",
    "хорошем",
)

LENGTHS = ("char_len_title", "char_len_desc")
_WEIGHT_COLUMNS = {"title": "tfidf_title", "description": "tfidf_des"}


def _fill_missing_text(column: str) -> Column:
    return F.coalesce(column, F.lit(MISSING_TEXT))


def text_stat_columns() -> dict[str, Column]:
    """Return expressions for the lowercased text lengths (using ``MISSING_TEXT`` for nulls) and ``has_desc``."""
    return {
        "char_len_title": F.length(F.lower(_fill_missing_text("title"))),
        "char_len_desc": F.length(F.lower(_fill_missing_text("description"))),
        "has_desc": F.col("description").isNotNull().cast("int"),
    }


def _build_tfidf_pipeline(
    idf: Mapping[str, float], input_col: str, output_col: str
) -> PipelineModel:
    """Build an L2-normalized TF-IDF pipeline from precomputed weights, as MLlib's IDF uses a different formula."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(idf), inputCol=input_col, outputCol="_counts"
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(list(idf.values())),
        inputCol="_counts",
        outputCol="_raw",
    )
    return PipelineModel(
        [vectorizer, idf_scaler, Normalizer(p=2, inputCol="_raw", outputCol=output_col)]
    )


@dataclass(frozen=True)
class TextFeatures(FeatureSet):
    """:func:`text_stat_columns`, plus a sparse TF-IDF vector over the most frequent terms of each text column.

    ``idf`` holds at most ``size`` terms per text column, in alphabetical order. It is serialized with the tasks, so
    computing TF-IDF requires no join or shuffle.
    """

    idf: Mapping[str, Mapping[str, float]]
    size: int
    inputs: Sequence[str] = (*LENGTHS, "has_desc")

    @classmethod
    def fit(cls, train: DataFrame, stop_words: DataFrame, size: int = 100) -> Self:
        def fit_column_idf(column: str) -> tuple[str, dict[str, float]]:
            vocabulary = fit_vocabulary(
                train.select(_fill_missing_text(column).alias(column)), column
            )
            return column, dict(
                sorted(
                    top_terms(vocabulary, size, stop_words)
                    .select("term", "idf")
                    .collect()
                )
            )

        return cls(
            dict(run_concurrently(train.sparkSession, fit_column_idf, _WEIGHT_COLUMNS)),
            size,
        )

    def transform(self, ads: DataFrame) -> DataFrame:
        ads = ads.withColumns(text_stat_columns())
        for column, output_col in _WEIGHT_COLUMNS.items():
            if idf := self.idf[column]:
                with_terms = ads.withColumn(
                    "_terms", tokenize(_fill_missing_text(column), TERM_PATTERN)
                )
                ads = (
                    _build_tfidf_pipeline(idf, "_terms", output_col)
                    .transform(with_terms)
                    .select(*ads.columns, output_col)
                )
        return ads

    @property
    def layout(self) -> FeatureLayout:
        widths = {
            output_col: len(self.idf[column])
            for column, output_col in _WEIGHT_COLUMNS.items()
        }
        return FeatureLayout(self.inputs, vectors=widths)

    def as_columns(self, ads: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Flatten the features for export: ``size`` TF-IDF columns per text, zero-padded for smaller vocabularies."""
        widths = self.layout.vectors
        array_columns = {
            name: vector_to_array(F.col(name))
            for name, width in widths.items()
            if width
        }
        weight_exprs = [
            f"{f'{name}[{index}]' if index < width else '0D'} AS {name}_{index}"
            for name, width in widths.items()
            for index in range(self.size)
        ]
        return (
            self.transform(ads)
            .withColumns(array_columns)
            .selectExpr(*keys, *LENGTHS, *weight_exprs, "has_desc")
        )
