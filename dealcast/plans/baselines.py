"""Linear baselines on price and item sequence number, used as benchmarks for more complex models."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.learning.linear import (
    Moments,
    compute_block_moments,
    fit_lasso,
    fit_least_squares,
)
from dealcast.operators.columns import all_not_null
from dealcast.operators.encoding import fit_levels, label_encode, filter_top_groups
from dealcast.operators.ordering import with_ordinal
from dealcast.operators.splits import (
    FIT,
    HOLDOUT,
    consecutive_folds,
    last_rows_role,
    time_folds,
)
from dealcast.sources.scratch import create_small_table
from dealcast.sources.tables import LABEL, TIME_ORDER, Tables
from dealcast.sources.workspace import Workspace

# A few extreme price outliers would dominate a linear fit, so the baselines only use ads below this price.
PRICE_LIMIT = 100_000
N_HOLDOUT = 20
MIN_ADS_TO_VALIDATE = 20

_NUMERIC_COLUMNS = ("price", "item_seq_number")


def _read_baseline_ads(
    spark: SparkSession, data_dir: str, *categorical_columns: str
) -> DataFrame:
    columns = [*TIME_ORDER, *_NUMERIC_COLUMNS, *categorical_columns, LABEL]
    price = F.col("price")
    ads = Tables(spark, data_dir).read("ads_train").select(*columns)
    return ads.filter(
        (price > float("-inf")) & (price < PRICE_LIMIT) & all_not_null(columns)
    )


def _with_region_code(ads: DataFrame) -> DataFrame:
    return label_encode(ads, fit_levels(ads, ["region"]), {"region": "region_code"})


def _split_role(ads: DataFrame) -> Column:
    return last_rows_role(ads, TIME_ORDER, N_HOLDOUT)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares with and without a region code; return coefficients and holdout MSE on the 20 latest ads."""
    ads = _read_baseline_ads(spark, data_dir, "region")
    moments = compute_block_moments(
        _with_region_code(ads),
        _split_role(ads),
        [*_NUMERIC_COLUMNS, "region_code"],
        LABEL,
    )
    rows = []
    if train := moments.get(FIT):
        base = fit_least_squares(train, use=[0, 1])
        regional = fit_least_squares(train)
        rows = [
            (
                "price_seq",
                train.n,
                base.intercept,
                *base.coefficients[:2],
                None,
                base.mse(moments[HOLDOUT]),
            ),
            (
                "price_seq_region",
                train.n,
                regional.intercept,
                *regional.coefficients,
                regional.mse(moments[HOLDOUT]),
            ),
        ]
    return create_small_table(
        spark,
        rows,
        "model string, n_fit bigint, intercept double, coef_price double, coef_item_seq_number double, "
        "coef_region double, holdout_mse double",
    )


def lasso_baseline(
    spark: SparkSession, data_dir: str, *, alpha: float = 1.0
) -> DataFrame:
    """Compare lasso with ordinary least squares by R-squared on the training set and the 20 latest (held-out) ads."""
    ads = _read_baseline_ads(spark, data_dir, "region")
    moments = compute_block_moments(ads, _split_role(ads), _NUMERIC_COLUMNS, LABEL)
    rows = []
    if train := moments.get(FIT):
        for name, model in (
            ("lasso", fit_lasso(train, alpha)),
            ("linear", fit_least_squares(train)),
        ):
            rows.append(
                (
                    name,
                    train.n,
                    model.intercept,
                    *model.coefficients,
                    model.r2(train),
                    model.r2(moments[HOLDOUT]),
                )
            )
    return create_small_table(
        spark,
        rows,
        "model string, n_fit bigint, intercept double, coef_price double, coef_item_seq_number double, "
        "fit_r2 double, holdout_r2 double",
    )


def largest_category_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline with a region code on the category with the most ads, holding out its 20 latest ads."""
    encoded = _with_region_code(
        _read_baseline_ads(spark, data_dir, "region", "category_name")
    )
    ads = filter_top_groups(encoded, "category_name", 1)
    block = F.struct("category_name", _split_role(ads))
    rows = []
    for (category, role), moments in compute_block_moments(
        ads, block, [*_NUMERIC_COLUMNS, "region_code"], LABEL
    ).items():
        if role == FIT:
            model = fit_least_squares(moments)
            rows.append(
                (category, moments.n + N_HOLDOUT, model.intercept, *model.coefficients)
            )
    return create_small_table(
        spark,
        rows,
        "category_name string, n_ads bigint, intercept double, coef_price double, coef_item_seq_number double, "
        "coef_region double",
    )


def cross_validate_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the baseline with 5-fold and 4-split time series cross-validation, and report each scheme's mean scores.

    Together the two schemes split the ads into a few contiguous blocks. One aggregation over them serves all nine fits.
    """
    ads, n = with_ordinal(_read_baseline_ads(spark, data_dir), TIME_ORDER)
    schemes = {"kfold": consecutive_folds(n, 5), "time": time_folds(n, 4)}
    block = F.struct(*(folds.block.alias(name) for name, folds in schemes.items()))
    block_moments = compute_block_moments(ads, block, _NUMERIC_COLUMNS, LABEL)

    def merge_moments(scheme: str, blocks: Sequence[int]) -> Moments:
        return reduce(
            operator.add,
            (
                block_moments[key]
                for key in sorted(block_moments)
                if key[scheme] in blocks
            ),
        )

    def score_folds(scheme: str) -> Iterator[tuple]:
        for fold, (train_blocks, test_block) in enumerate(schemes[scheme].splits):
            train = merge_moments(scheme, train_blocks)
            test = merge_moments(scheme, [test_block])
            model = fit_least_squares(train)
            yield scheme, fold, train.n, test.n, model.mse(test), model.r2(test)

    rows = (
        [row for scheme in schemes for row in score_folds(scheme)]
        if n >= MIN_ADS_TO_VALIDATE
        else []
    )
    scores = create_small_table(
        spark,
        rows,
        "scheme string, fold int, n_fit bigint, n_test bigint, mse double, r2 double",
    )
    means = scores.groupBy("scheme").avg("mse", "r2").collect()
    report = {scheme: {"mse": mse, "r2": r2} for scheme, mse, r2 in means}
    Workspace(spark, output_dir).report("cross_validate_linear", **report)
    return scores
