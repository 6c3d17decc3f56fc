"""Batch scoring with previously saved models. Nothing is fitted on the ads being scored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.features.model import StackedModel, load_scorer
from dealcast.functions.numeric import clip
from dealcast.learning.training import PREDICTION
from dealcast.learning.trees import Boosting, Forest
from dealcast.operators.columns import align_columns
from dealcast.operators.dedup import first_per_key, union_all
from dealcast.operators.splits import FIT
from dealcast.plans import submission
from dealcast.plans.predictions import time_role, write_predictions
from dealcast.sources import schemas
from dealcast.sources.tables import AD_KEY, AD_SORT_KEY, LABEL, Tables
from dealcast.sources.versions import VersionedFolder
from dealcast.sources.workspace import Workspace

_PREDICTION_COLUMNS = {
    "calendar": "activation_predicted",
    "history": "periods_predicted",
    "tabular": "tabular_predicted",
    "text": "nlp_predicted",
}


def score_ads(
    model_dir: str,
    ads: DataFrame,
    output_dir: str | None = None,
    name: str = "scores",
    *,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Score ``ads`` with a saved single or stacked model, and publish a table and a CSV export named ``name``.

    ``model_dir`` is a directory under a job's ``models``, or one version in it. Missing columns are treated as null.
    Returns ``source``, ``item_id``, the base predictions of a stacked model, and the prediction clipped to [0, 1].
    Ads are dropped if they lack a required input that the model does not impute, such as price for boosted models.

    With ``first_by``, ads are deduplicated by keeping the first row in ascending order of those columns. This is done
    after scoring, so that only a few numeric columns are shuffled instead of all the text.
    """
    spark = ads.sparkSession
    versions = VersionedFolder(spark, model_dir)
    workspace = Workspace(spark, output_dir)
    model = load_scorer(spark, versions.location() if versions.exists() else model_dir)
    base_columns = list(model.bases) if isinstance(model, StackedModel) else []
    extra_fields = [
        ads.schema[column]
        for column in first_by
        if column not in schemas.AD_TO_SCORE.names
    ]
    predictions = model.predict(
        align_columns(ads, StructType([*schemas.AD_TO_SCORE, *extra_fields]))
    )
    if first_by:
        predictions = first_per_key(
            predictions.select(*AD_KEY, *base_columns, PREDICTION, *first_by),
            AD_SORT_KEY,
            first_by,
        )
    scores = workspace.table(name).replace(
        predictions.select(*AD_KEY, *base_columns, clip(F.col(PREDICTION)).alias(LABEL))
    )
    write_predictions(workspace, name, scores)
    return scores


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_models: Mapping[str, Forest | Boosting] = submission.BASE_MODELS,
) -> DataFrame:
    """Score the holdout, test and active test ads with the model saved by ``raw_to_submission``.

    That job runs first, and only trains models that have not already been saved for the same input.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    submission.raw_to_submission(
        spark, data_dir, workspace.folder, base_models=base_models
    )
    unseen_ads = tables.ads().filter(
        F.isnotnull("item_id") & (time_role(tables.ads(), usable=F.lit(True)) != FIT)
    )
    ads = union_all(
        [
            unseen_ads,
            tables.read("ads_test_active").withColumn("source", F.lit("test_active")),
        ]
    )
    scores = score_ads(
        workspace.model("submission").path, ads, workspace.folder, first_by=["line_no"]
    )
    return scores.withColumnsRenamed(_PREDICTION_COLUMNS)
