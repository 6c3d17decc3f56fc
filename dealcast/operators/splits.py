"""Sampling, holdout splits and cross-validation folds that do not depend on row order or partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dealcast.functions.numeric import uniform_from_key
from dealcast.operators.ordering import slice_rows

FIT = "fit"
HOLDOUT = "holdout"


def _is_sampled(key: str, share: float, seed: int) -> Column:
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    return uniform_from_key(F.col(key), seed) < share


def sample_by_key(df: DataFrame, key: str, share: float, seed: int) -> DataFrame:
    """Keep all rows for a random fraction of the keys. Tables sampled with the same seed remain joinable."""
    return df.filter(_is_sampled(key, share, seed))


def random_role(key: str, holdout_share: float, seed: int) -> Column:
    """Assign 'holdout' to a random fraction of the keys and 'fit' to the rest."""
    return F.when(_is_sampled(key, holdout_share, seed), HOLDOUT).otherwise(FIT)


def fit_count(n_rows: int) -> int:
    """Return the training set size when the last 20% of ``n_rows`` ordered rows are held out."""
    return n_rows - n_rows // 5


def _role_from_cutoff(first_holdout_row: Row | None) -> Column:
    if first_holdout_row is None:
        return F.lit(FIT)
    cutoff = first_holdout_row.asDict()
    is_before_cutoff = F.struct(*cutoff) < F.struct(
        *(F.lit(value).alias(name) for name, value in cutoff.items())
    )
    return F.when(is_before_cutoff, FIT).otherwise(HOLDOUT)


def tail_role(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Assign 'holdout' to the last 20% of rows and 'fit' to the rest. ``order_by`` must be a unique, non-null key.

    Only rows with the same leading sort key (e.g. the date) as the first holdout row are sorted.
    """
    n_fit = fit_count(df.count())
    return _role_from_cutoff(
        slice_rows(df.select(*order_by), n_fit, n_fit + 1, order_by)
        .drop("ordinal")
        .first()
    )


def last_rows_role(df: DataFrame, order_by: Sequence[str], n_holdout: int) -> Column:
    """Assign roles like :func:`tail_role` for a small ``n_holdout``, using top-k to avoid a full sort or shuffle."""
    holdout_df = df.select(*order_by).orderBy(*map(F.desc, order_by)).limit(n_holdout)
    return _role_from_cutoff(holdout_df.agg(F.min(F.struct(*order_by))).first()[0])


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows with the given role."""
    return df.filter(F.col("role") == role)


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds over numbered blocks of rows. Each split is a (training blocks, test block) pair."""

    block: Column
    splits: Sequence[tuple[Sequence[int], int]]


def _block_from_starts(starts: Sequence[int]) -> Column:
    """Return the block index for ``ordinal``. Block 0 precedes the first start, and each start begins a new block."""
    return sum(((F.col("ordinal") >= start).cast("int") for start in starts), F.lit(0))


def _leave_one_block_out(n_folds: int) -> list[tuple[list[int], int]]:
    return [
        ([block for block in range(n_folds) if block != test_block], test_block)
        for test_block in range(n_folds)
    ]


def time_folds(n_rows: int, n_folds: int) -> Folds:
    """Build expanding-window folds over ``ordinal`` 0 to ``n_rows - 1``.

    Each fold tests on one of the last ``n_folds`` blocks and trains on all earlier rows.
    """
    test_size = n_rows // (n_folds + 1)
    starts = [n_rows - (n_folds - fold) * test_size for fold in range(n_folds)]
    return Folds(
        _block_from_starts(starts),
        [(list(range(fold + 1)), fold + 1) for fold in range(n_folds)],
    )


def consecutive_folds(n_rows: int, n_folds: int) -> Folds:
    """Build contiguous folds over zero-based ``ordinal``. The first ``n_rows % n_folds`` blocks get one extra row."""
    starts = [
        fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
        for fold in range(1, n_folds)
    ]
    return Folds(_block_from_starts(starts), _leave_one_block_out(n_folds))


def random_folds(key: str, n_folds: int, seed: int) -> Folds:
    """Build folds by randomly assigning each key to one of ``n_folds`` blocks."""
    return Folds(
        F.floor(uniform_from_key(F.col(key), seed) * n_folds).cast("int"),
        _leave_one_block_out(n_folds),
    )
