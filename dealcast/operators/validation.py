"""Data quality rules. A rule is a predicate that every row must satisfy; a null result counts as a failure."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.dedup import find_duplicate_keys

Rules = Mapping[str, Column]


class DataQualityError(ValueError):
    """Raised on a data quality violation that the job cannot recover from."""


def _violates_rule(rule: Column) -> Column:
    return ~rule.eqNullSafe(True)


def check_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate all rules in a single pass. Return one row per rule, counting all failures and those due to nulls."""
    results = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count("*").alias("n_rows"),
            F.count_if(_violates_rule(rule)).alias("n_failed"),
            F.count_if(rule.isNull()).alias("n_failed_by_null"),
        )
        for name, rule in rules.items()
    ]
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("n_failed") == 0)


def require_passed(report: DataFrame) -> None:
    """Raise :class:`DataQualityError` if any rule in a :func:`check_rows` report failed."""
    failed_rules = [
        row.asDict() for row in report.filter(~F.col("passed")).drop("passed").collect()
    ]
    if failed_rules:
        raise DataQualityError(f"rules failed: {failed_rules}")


def passes_all_rules(rules: Rules) -> Column:
    return reduce(operator.and_, rules.values())


def find_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with the name of the first violated rule in ``failed_rule``."""
    first_failed_rule = F.coalesce(
        *(F.when(_violates_rule(rule), name) for name, rule in rules.items())
    )
    return df.withColumn("failed_rule", first_failed_rule).filter(
        F.col("failed_rule").isNotNull()
    )


def require_unique(df: DataFrame, key: str | Sequence[str]) -> None:
    """Raise :class:`DataQualityError` with an example duplicate if ``key`` is not unique."""
    duplicate = find_duplicate_keys(df, key).first()
    if duplicate is not None:
        raise DataQualityError(f"key is not unique: {duplicate.asDict()}")
