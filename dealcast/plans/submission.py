"""End-to-end pipeline from raw tables to a submission, organized into resumable stages.

Each stage commits its output under a tag derived from the input files and the settings. A later run with the same
tag reuses committed outputs and recomputes the rest. Stages always read their inputs from storage, so a resumed
run produces exactly the same results as an uninterrupted one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.features import history
from dealcast.features.base import FeatureSet
from dealcast.features.calendar import CalendarFeatures
from dealcast.features.history_scores import HistoryFeatures
from dealcast.features.model import DealModel, Featurizer, StackedModel
from dealcast.features.prices import get_market_prices
from dealcast.features.tabular import PlainNumbers, fit_tabular
from dealcast.features.text import LENGTHS, TextFeatures
from dealcast.functions.aggregates import mean_squared_error
from dealcast.functions.numeric import clip
from dealcast.learning.persistence import load_model, save_model
from dealcast.learning.stacking import (
    fit_fold_models,
    average_fold_models,
    out_of_fold_predictions,
)
from dealcast.learning.training import FEATURES, PREDICTION
from dealcast.learning.trees import BinnedBoosting, Boosting, Forest, SparseForest
from dealcast.operators.joins import join_tables
from dealcast.operators.splits import FIT, HOLDOUT, random_folds, filter_by_role
from dealcast.operators.validation import check_rows, require_unique
from dealcast.plans import predictions
from dealcast.plans.features import fit_history_scores
from dealcast.plans.history import read_seller_history
from dealcast.sources.tables import (
    AD_KEY,
    AD_SORT_KEY,
    LABEL,
    RAW_TABLES,
    SOURCES,
    Tables,
    filter_by_source,
)
from dealcast.sources.workspace import Workspace

BASE_MODELS = {
    "calendar": Forest(trees=20, depth=4, min_leaf=20, seed=13),
    "history": Forest(trees=30, depth=6, min_leaf=20, seed=13),
    "tabular": SparseForest(
        trees=50, depth=12, min_leaf=20, feature_share=0.2, seed=27
    ),
    "text": BinnedBoosting(
        iterations=30,
        rate=0.3,
        depth=3,
        min_leaf=20,
        row_share=0.9,
        feature_share=0.5,
        seed=99,
    ),
}
STACK = Forest(trees=20, depth=5, min_leaf=20, seed=45)
STACKING_FOLDS = 3

_INPUTS = (*RAW_TABLES, "stop_words")


@dataclass(frozen=True)
class _PipelineRun:
    """The stages of a pipeline run. A stage is skipped if its output is already committed under ``tag``."""

    tables: Tables
    workspace: Workspace
    tag: str

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.workspace.table(name).ensure(self.tag, build)

    def saved(self, name: str, fit_and_save: Callable[[str], None]) -> str:
        """Return the path of a saved model, fitting it first if it is not yet committed under this run's tag."""
        model_store = self.workspace.model(name)
        return (
            model_store.location()
            if model_store.has(self.tag)
            else model_store.publish(fit_and_save, self.tag)
        )

    def validate(self) -> DataFrame:
        """Fail on schema mismatches or duplicate ads. Count and quarantine periods with out-of-order dates."""
        run_concurrently(self.tables.spark, self.tables.check_schema, _INPUTS)
        for source in SOURCES:
            require_unique(self.tables.read(f"ads_{source}"), "item_id")
        self.workspace.table("rejected_periods").replace(
            history.get_invalid_periods(self.tables.periods())
        )
        return check_rows(
            history.fill_missing_activation_date(self.tables.periods()),
            history.build_date_rules(check_activation=True),
        )

    def fit_features(self, family: str) -> list[FeatureSet]:
        train_df = self.tables.read("ads_train")
        match family:
            case "calendar":
                return [CalendarFeatures()]
            case "history":
                seller_history = self.table(
                    "user_period_features", lambda: read_seller_history(self.tables)
                )
                return [
                    HistoryFeatures(
                        fit_history_scores(self.tables, self.workspace, seller_history)
                    )
                ]
            case "tabular":
                return fit_tabular(train_df, get_market_prices(self.tables))
            case "text":
                return [
                    replace(
                        TextFeatures.fit(train_df, self.tables.stop_words()),
                        inputs=LENGTHS,
                    )
                ]
        raise ValueError(f"unknown feature family {family!r}")

    def base_predictions(
        self, family: str, setting: Forest | Boosting, ads: DataFrame
    ) -> DataFrame:
        """Return a feature family's out-of-fold prediction for every ad, in a column named after the family."""
        spark = self.tables.spark
        folds = random_folds("item_id", STACKING_FOLDS, STACK.seed)
        state_path = self.saved(
            f"{family}_state",
            lambda path: Featurizer(self.fit_features(family)).save(path),
        )

        def featurize() -> DataFrame:
            fold_id = F.when(F.col("role") == FIT, folds.block).alias("block")
            return (
                Featurizer.load(spark, state_path)
                .assemble(ads)
                .select(*AD_KEY, "role", fold_id, LABEL, FEATURES)
            )

        features_df = self.table(f"{family}_features", featurize)

        def fit_and_save(path: str) -> None:
            train_df = predictions.prepare_training_rows(features_df, F.col("block"))
            save_model(fit_fold_models(setting, train_df, LABEL, folds.splits), path)

        def predict() -> DataFrame:
            fold_models = load_model(spark, self.saved(f"{family}_folds", fit_and_save))
            predictions_df = out_of_fold_predictions(
                fold_models, features_df, STACKING_FOLDS
            )
            return predictions_df.select(*AD_KEY, F.col(PREDICTION).alias(family))

        return self.table(f"{family}_predictions", predict)

    def base_model(self, family: str) -> DealModel:
        """Load a feature family's saved featurizer and fold models as a single model for scoring new ads."""
        spark = self.tables.spark
        state_dir, folds_dir = (
            self.workspace.model(f"{family}_{suffix}").location()
            for suffix in ("state", "folds")
        )
        return DealModel(
            Featurizer.load(spark, state_dir),
            average_fold_models(load_model(spark, folds_dir), STACKING_FOLDS),
        )


def raw_to_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_models: Mapping[str, Forest | Boosting] = BASE_MODELS,
) -> DataFrame:
    """Validate the raw tables, train calendar, history, tabular and text models, stack them, and export ``submission``.

    The most recent 20% of labelled ads are held out from all training and used to report each model's RMSE.
    Returns stacked predictions for the holdout and test ads. To resume, rerun with the same ``output_dir``.
    All models and their feature state are also saved as a single ``submission`` model for scoring new ads.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    run = _PipelineRun(
        tables,
        workspace,
        f"{tables.fingerprint(*_INPUTS)} {dict(base_models)} {STACK} {STACKING_FOLDS}",
    )
    run.table("period_checks", run.validate)

    def build_stack_features() -> DataFrame:
        ads = tables.ads().withColumn(
            "role", predictions.time_role(tables.ads(), usable=F.lit(True))
        )
        prediction_dfs = run_concurrently(
            spark, lambda entry: run.base_predictions(*entry, ads), base_models.items()
        )
        return join_tables(
            [ads.select(*AD_KEY, "role", LABEL), *prediction_dfs], AD_SORT_KEY
        )

    inputs = run.table("stack_features", build_stack_features)

    def fit_stack(path: str) -> None:
        featurizer = Featurizer([PlainNumbers(list(base_models))])
        DealModel(
            featurizer,
            STACK.fit(
                predictions.prepare_training_rows(featurizer.assemble(inputs)), LABEL
            ),
        ).save(path)

    def predict() -> DataFrame:
        predictions_df = DealModel.load(spark, run.saved("stack", fit_stack)).predict(
            inputs.filter(F.col("role") != FIT)
        )
        return predictions_df.select(
            *inputs.columns, clip(F.col(PREDICTION)).alias("stack")
        )

    def save_stacked_model(path: str) -> None:
        models_by_family = dict(
            zip(
                base_models,
                run_concurrently(spark, run.base_model, base_models),
                strict=True,
            )
        )
        StackedModel(
            models_by_family, DealModel.load(spark, run.saved("stack", fit_stack))
        ).save(path)

    stacked_df = run.table("stack_predictions", predict)
    run.saved("submission", save_stacked_model)
    rmse_exprs = [
        F.sqrt(mean_squared_error(F.col(name), F.col(LABEL))).alias(name)
        for name in (*base_models, "stack")
    ]
    workspace.report(
        "submission",
        holdout_rmse=filter_by_role(stacked_df, HOLDOUT)
        .agg(*rmse_exprs)
        .first()
        .asDict(),
    )
    result = stacked_df.select(*AD_KEY, F.col("stack").alias(LABEL))
    predictions.write_predictions(
        workspace, "submission", filter_by_source(result, "test")
    )
    return result
