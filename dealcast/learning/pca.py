"""Principal component analysis (PCA) of centred, unscaled columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: the column means and one row of loadings per component."""

    columns: Sequence[str]
    means: Sequence[float]
    loadings: Sequence[Sequence[float]]

    def scores(self) -> list[Column]:
        """Return the projections as column expressions. MLlib's own transform does not centre the data."""
        centred = [
            F.col(name) - mean
            for name, mean in zip(self.columns, self.means, strict=True)
        ]
        return [
            sum(value * weight for value, weight in zip(centred, row, strict=True))
            for row in self.loadings
        ]


def fit_pca(df: DataFrame, columns: Sequence[str], k: int) -> PrincipalComponents:
    """Fit the top ``k`` principal components, each signed so that its largest-magnitude loading is positive.

    ``df`` is scanned several times, so pass a materialised DataFrame.
    """
    n_rows, *means = df.agg(
        F.count("*"), *(F.coalesce(F.avg(name), F.lit(0.0)) for name in columns)
    ).first()
    if n_rows < 2:
        return PrincipalComponents(
            list(columns), means, np.eye(k, len(columns)).tolist()
        )
    centred = F.array(
        *(F.col(name) - mean for name, mean in zip(columns, means, strict=True))
    )
    loadings = (
        PCA(k=k, inputCol="centred")
        .fit(df.select(array_to_vector(centred).alias("centred")))
        .pc.toArray()
        .T
    )
    signs = np.sign(loadings[np.arange(k), np.abs(loadings).argmax(axis=1)])
    return PrincipalComponents(
        list(columns), means, (loadings * signs[:, None]).tolist()
    )
