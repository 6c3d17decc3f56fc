"""Test the single-pass linear baselines against reference fits on the raw rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealcast.learning.linear import compute_block_moments, fit_least_squares
from dealcast.plans import baselines
from dealcast.sources.workspace import Workspace
from tests import market
from tests.compare import to_pandas, query_to_pandas

NUMERIC_FEATURES = ["price", "item_seq_number"]


@pytest.fixture(params=["small_data", "messy_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _ads(data_dir: str, *required_columns: str) -> pd.DataFrame:
    ads = query_to_pandas(
        data_dir,
        "FROM ads_train WHERE isfinite(price) AND price < 100000 ORDER BY activation_date, item_id",
    )
    ads = ads.dropna(subset=["item_seq_number", *required_columns])
    return ads.assign(code=pd.factorize(ads.region, sort=True)[0], one=1.0)


def _build_design_matrix(ads: pd.DataFrame, features: list[str]) -> np.ndarray:
    return ads[["one", *features]].to_numpy(float)


def _fit(ads: pd.DataFrame, features: list[str]) -> np.ndarray:
    return np.linalg.lstsq(_build_design_matrix(ads, features), ads.deal_probability)[0]


def _compute_mse_and_r2(
    ads: pd.DataFrame, features: list[str], weights: np.ndarray
) -> tuple[float, float]:
    mse = np.mean(
        (_build_design_matrix(ads, features) @ weights - ads.deal_probability) ** 2
    )
    return mse, 1 - mse / np.var(ads.deal_probability)


def test_linear_baseline_matches_numpy_least_squares(spark, data_dir):
    ads = _ads(data_dir, "region")
    results = {
        row.model: row for row in baselines.linear_baseline(spark, data_dir).collect()
    }
    for model, features in {
        "price_seq": NUMERIC_FEATURES,
        "price_seq_region": [*NUMERIC_FEATURES, "code"],
    }.items():
        weights = _fit(ads[:-20], features)
        expected = [
            len(ads) - 20,
            *weights,
            _compute_mse_and_r2(ads[-20:], features, weights)[0],
        ]
        assert [
            value for value in results[model][1:] if value is not None
        ] == pytest.approx(expected, rel=1e-8)
    assert results["price_seq"].coef_region is None


def test_lasso_satisfies_optimality_conditions(spark, data_dir):
    ads = _ads(data_dir, "region")
    results = {
        row.model: row for row in baselines.lasso_baseline(spark, data_dir).collect()
    }
    train = ads[:-20]
    weights = np.array(results["lasso"][2:5])
    neg_gradient = (
        _build_design_matrix(train, NUMERIC_FEATURES).T
        @ (
            train.deal_probability
            - _build_design_matrix(train, NUMERIC_FEATURES) @ weights
        )
        / len(train)
    )
    assert neg_gradient[0] == pytest.approx(0, abs=1e-12)
    for weight, component in zip(weights[1:], neg_gradient[1:], strict=True):
        assert (
            component == pytest.approx(np.sign(weight))
            if weight
            else abs(component) <= 1
        )
    assert results["lasso"][5:] == pytest.approx(
        [
            _compute_mse_and_r2(split, NUMERIC_FEATURES, weights)[1]
            for split in (train, ads[-20:])
        ]
    )
    assert results["linear"][2:5] == pytest.approx(_fit(train, NUMERIC_FEATURES))


def test_largest_category_linear_matches_numpy_least_squares(spark, data_dir):
    ads = _ads(data_dir, "region", "category_name")
    category = ads.category_name.mode()[0]
    category_ads = ads[ads.category_name == category]
    (row,) = baselines.largest_category_linear(spark, data_dir).collect()
    assert row.category_name == category
    assert row[1:] == pytest.approx(
        (len(category_ads), *_fit(category_ads[:-20], [*NUMERIC_FEATURES, "code"])),
        rel=1e-8,
    )


def test_cross_validation(spark, data_dir, tmp_path):
    ads = _ads(data_dir)
    indices = np.arange(len(ads))
    fold_size = len(ads) // 5
    folds = [
        (np.setdiff1d(indices, block), block) for block in np.array_split(indices, 5)
    ]
    folds += [
        (indices[:start], indices[start : start + fold_size])
        for start in range(len(ads) - 4 * fold_size, len(ads), fold_size)
    ]
    expected = [
        (
            len(train),
            len(test),
            *_compute_mse_and_r2(
                ads.iloc[test],
                NUMERIC_FEATURES,
                _fit(ads.iloc[train], NUMERIC_FEATURES),
            ),
        )
        for train, test in folds
    ]
    result = to_pandas(baselines.cross_validate_linear(spark, data_dir, str(tmp_path)))
    result = result.set_index(["scheme", "fold"]).sort_index()
    np.testing.assert_allclose(result, expected, rtol=1e-7)
    report = Workspace(spark, str(tmp_path)).read_report("cross_validate_linear")
    assert report["time"]["mse"] == pytest.approx(result.mse["time"].mean())


@pytest.mark.parametrize(
    "job",
    [
        baselines.linear_baseline,
        baselines.lasso_baseline,
        baselines.largest_category_linear,
        baselines.cross_validate_linear,
    ],
)
def test_returns_no_rows_with_too_few_ads(spark, tmp_path, job):
    assert (
        job(
            spark,
            market.write_tables(
                tmp_path,
                {"ads_train": market.generate_messy_tables()["ads_train"][:19]},
            ),
        ).count()
        == 0
    )


def test_least_squares_handles_constant_and_duplicate_features(spark):
    df = spark.range(50).selectExpr(
        "id AS x", "id AS same", "0.1D AS constant", "2 * id + 1 AS y"
    )
    moments = compute_block_moments(df, F.lit("all"), ["x", "same", "constant"], "y")[
        "all"
    ]
    model = fit_least_squares(moments)
    assert (model.intercept, *model.coefficients, model.r2(moments)) == pytest.approx(
        (1, 1, 1, 0, 1)
    )
