"""Listing history features, aggregated from display periods per ad and per seller.

Labelled ads have no display periods, so their history features come only from the same seller's other ads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.aggregates import small_int_median
from dealcast.functions.dates import (
    HOLIDAYS,
    calendar_columns,
    calendar_column_names,
    interval_days,
    interval_key,
)
from dealcast.operators.columns import alias_columns
from dealcast.operators.validation import Rules, find_invalid_rows, passes_all_rules

PERIOD_DATE_COLUMNS = ("activation_date", "date_from", "date_to")

PERIOD_FEATURES = (
    "days_to_publish",
    "days_online",
    *(
        name
        for date_col in PERIOD_DATE_COLUMNS
        for name in calendar_column_names(date_col)
    ),
)
ITEM_FEATURES = (
    "nlisted",
    "sum_days_online",
    "mean_days_online",
    "last_days_online",
    "sum_days_to_publish",
    "mean_days_to_publish",
    *calendar_column_names("median_date_to"),
    *calendar_column_names("start_date"),
    *calendar_column_names("end_date"),
)
SELLER_FEATURES = (*PERIOD_FEATURES, *ITEM_FEATURES, "nitems")


def build_date_rules(check_activation: bool = False) -> Rules:
    """Build validation rules for ``date_to >= date_from`` and, optionally, ``date_from >= activation_date``."""
    rules = {"ends_after_start": F.col("date_to") >= F.col("date_from")}
    if check_activation:
        rules["starts_after_activation"] = F.col("date_from") >= F.col(
            "activation_date"
        )
    return rules


def fill_missing_activation_date(periods: DataFrame) -> DataFrame:
    """Fill a null ``activation_date`` with the period's start date."""
    return periods.withColumn(
        "activation_date", F.coalesce("activation_date", "date_from")
    )


def get_valid_periods(periods: DataFrame, check_activation: bool = False) -> DataFrame:
    return fill_missing_activation_date(periods).filter(
        passes_all_rules(build_date_rules(check_activation))
    )


def get_invalid_periods(
    periods: DataFrame, check_activation: bool = False
) -> DataFrame:
    return find_invalid_rows(
        fill_missing_activation_date(periods), build_date_rules(check_activation)
    )


def duration_columns() -> dict[str, Column]:
    """Return expressions for a period's publication delay and time online, both in days."""
    return {
        "days_to_publish": F.datediff("date_from", "activation_date"),
        "days_online": F.datediff("date_to", "date_from"),
    }


def with_period_features(
    periods: DataFrame, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Add ``PERIOD_FEATURES``: the two durations and the calendar features of all three date columns."""
    columns = duration_columns()
    for date_col in PERIOD_DATE_COLUMNS:
        columns |= calendar_columns(F.col(date_col), date_col, holidays)
    return periods.withColumns(columns)


def item_totals() -> dict[str, Column]:
    """Return order-independent aggregate expressions over an ad's valid periods."""
    durations = duration_columns()
    return {
        "nlisted": F.count("*"),
        "sum_days_online": F.sum(durations["days_online"]),
        "sum_days_to_publish": F.sum(durations["days_to_publish"]),
        "last_days_online": interval_days(
            F.max(interval_key(F.col("date_from"), F.col("date_to")))
        ),
        "start_date": F.min("date_from"),
        "end_date": F.max("date_to"),
    }


def aggregate_item_history(
    periods: DataFrame,
    keys: Sequence[str] = ("item_id",),
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Compute ``PERIOD_FEATURES`` of each ad's first valid period and ``ITEM_FEATURES`` over all its valid periods.

    Uses a single aggregation with bounded state, since even the medians cover at most 366 distinct values. Partial
    aggregation therefore reduces an ad with millions of periods to one row per task before the shuffle.
    """
    with_end_calendar = periods.withColumns(
        calendar_columns(F.col("date_to"), "date_to", holidays)
    )
    totals = with_end_calendar.groupBy(*keys).agg(
        *alias_columns(item_totals()),
        F.min(F.struct("date_from", "date_to", "activation_date")).alias(
            "first_period"
        ),
        small_int_median(F.col("date_to_isholiday"), 1).alias(
            "median_date_to_isholiday"
        ),
        small_int_median(F.col("date_to_wday"), 6).alias("median_date_to_wday"),
        F.median("date_to_yday").alias("median_date_to_yday"),
    )
    derived_columns = {
        "mean_days_online": F.col("sum_days_online") / F.col("nlisted"),
        "mean_days_to_publish": F.col("sum_days_to_publish") / F.col("nlisted"),
        **calendar_columns(F.col("start_date"), "start_date", holidays),
        **calendar_columns(F.col("end_date"), "end_date", holidays),
    }
    items = with_period_features(
        totals.select("*", "first_period.*"), holidays
    ).withColumns(derived_columns)
    return items.select(*keys, *PERIOD_FEATURES, *ITEM_FEATURES)


def average_per_seller(item_history: DataFrame) -> DataFrame:
    """Compute ``SELLER_FEATURES``: per-seller means of the :func:`aggregate_item_history` features, plus ad count."""
    means = [F.avg(name).alias(name) for name in (*PERIOD_FEATURES, *ITEM_FEATURES)]
    return item_history.groupBy("user_id").agg(*means, F.count("*").alias("nitems"))


def aggregate_seller_history(
    periods: DataFrame, owners: DataFrame, holidays: Sequence[str] = HOLIDAYS
) -> DataFrame:
    """Compute ``SELLER_FEATURES`` for every seller who has an ad with a valid period.

    Both sides are reduced to one row per ad before the join, so it has no key skew and needs no additional
    shuffle. Features that the caller does not select are never computed.
    """
    return average_per_seller(
        aggregate_item_history(get_valid_periods(periods), holidays=holidays).join(
            owners, "item_id"
        )
    )
