"""Seller history reduced to four PCA scores, imputed from the earliest ad for sellers without history."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.base import FeatureSet
from dealcast.features.listings import LABEL_COLUMNS
from dealcast.features.tabular import LabelFeatures
from dealcast.learning.pca import PrincipalComponents, fit_pca
from dealcast.learning.persistence import load_model, save_model
from dealcast.learning.training import (
    FEATURES,
    FeatureLayout,
    NoTrainingRowsError,
    checkpoint_training_rows,
)
from dealcast.learning.trees import Forest, fit_multi_output_model
from dealcast.operators.columns import drop_columns_containing
from dealcast.operators.joins import lookup_join
from dealcast.operators.splits import FIT, random_role
from dealcast.sources.filesystem import create_json, read_json

PCA_SCORE_COLUMNS = ("pca_1", "pca_2", "pca_3", "pca_4")
IMPUTATION_FOREST = Forest(trees=30, depth=8, min_leaf=5, seed=13)


def fit_history_pca(history: DataFrame) -> PrincipalComponents:
    """Fit PCA on the seller features, excluding day-of-year columns, which reflect timing rather than behaviour."""
    return fit_pca(
        history,
        drop_columns_containing(history, "yday").drop("user_id").columns,
        len(PCA_SCORE_COLUMNS),
    )


def project_history(history: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Project seller history onto the principal components, returning ``user_id`` and ``PCA_SCORE_COLUMNS``."""
    return history.select("user_id", *components.scores()).toDF(
        "user_id", *PCA_SCORE_COLUMNS
    )


def assemble_profiles(profiles: DataFrame, labels: LabelFeatures) -> DataFrame:
    """Add a feature vector of the normalized price and encoded categorical columns to each ad profile."""
    return (FeatureLayout(["price_norm"]) + labels.layout).assemble(
        labels.transform(profiles)
    )


@dataclass(frozen=True)
class HistoryImputer:
    """Fitted PCA components, plus one random forest per score to impute it from a seller's earliest ad profile."""

    components: PrincipalComponents
    labels: LabelFeatures
    forests: Transformer

    @classmethod
    def fit(
        cls, history: DataFrame, profiles: DataFrame, forest: Forest = IMPUTATION_FOREST
    ) -> Self:
        """Fit on a random 75% of the sellers that have both history and a profile. Inputs should be materialized."""
        components = fit_history_pca(history)
        labels = LabelFeatures.fit(profiles, ordinal=LABEL_COLUMNS)
        train_profiles = profiles.filter(
            random_role("user_id", 0.25, forest.seed) == FIT
        )
        assembled = assemble_profiles(
            train_profiles.join(project_history(history, components), "user_id"), labels
        )
        # Cast to float: a double's low-order bits depend on summation order and could change which tied split is chosen.
        targets = [
            F.col(score).cast("float").alias(f"true_{score}")
            for score in PCA_SCORE_COLUMNS
        ]
        try:
            train = checkpoint_training_rows(
                assembled.select("user_id", FEATURES, *targets), "user_id"
            )
        except NoTrainingRowsError:
            # No history to train on yet, so impute the mean score (0) for every seller.
            zero_scores_sql = ", ".join(f"0D AS {score}" for score in PCA_SCORE_COLUMNS)
            return cls(
                components,
                labels,
                SQLTransformer(statement=f"SELECT *, {zero_scores_sql} FROM __THIS__"),
            )
        return cls(
            components,
            labels,
            fit_multi_output_model(
                forest, train, {f"true_{score}": score for score in PCA_SCORE_COLUMNS}
            ),
        )

    def scores(
        self, sellers: DataFrame, history: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Return scores per distinct ``user_id``, with their ``origin``: 'history', 'model' or 'none' (all zeros)."""
        seller_ids = sellers.select("user_id").distinct()
        observed_scores = project_history(history, self.components).withColumn(
            "origin", F.lit("history")
        )
        cold_start_profiles = profiles.join(seller_ids, "user_id", "left_semi").join(
            history, "user_id", "left_anti"
        )
        imputed_scores = self.forests.transform(
            assemble_profiles(cold_start_profiles, self.labels)
        ).withColumn("origin", F.lit("model"))
        seller_scores = seller_ids.join(
            observed_scores.unionByName(imputed_scores.select(observed_scores.columns)),
            "user_id",
            "left",
        )
        return seller_scores.fillna(
            {"origin": "none", **dict.fromkeys(PCA_SCORE_COLUMNS, 0.0)}
        ).select("user_id", "origin", *PCA_SCORE_COLUMNS)

    def save(self, path: str) -> None:
        create_json(
            SparkSession.active(), f"{path}/components.json", asdict(self.components)
        )
        self.labels.save(f"{path}/labels")
        save_model(self.forests, f"{path}/forests")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        components = PrincipalComponents(**read_json(spark, f"{path}/components.json"))
        return cls(
            components,
            LabelFeatures.load(spark, f"{path}/labels"),
            load_model(spark, f"{path}/forests"),
        )


@dataclass(frozen=True)
class HistoryFeatures(FeatureSet):
    """PCA scores of each ad's seller. Sellers missing from ``scores`` default to the mean score (0)."""

    scores: DataFrame
    shuffles = True

    def transform(self, ads: DataFrame) -> DataFrame:
        with_scores = lookup_join(
            ads, self.scores.select("user_id", *PCA_SCORE_COLUMNS), "user_id"
        )
        return with_scores.select(
            *ads.columns,
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in PCA_SCORE_COLUMNS),
        )

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(PCA_SCORE_COLUMNS)
