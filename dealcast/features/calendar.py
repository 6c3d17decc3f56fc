"""Calendar features derived from an ad's activation date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.features.base import FeatureSet
from dealcast.functions.dates import HOLIDAYS, calendar_columns, calendar_column_names
from dealcast.learning.training import FeatureLayout

_PREFIX = "item_activation_date"
CALENDAR_FEATURES = calendar_column_names(_PREFIX)


@dataclass(frozen=True)
class CalendarFeatures(FeatureSet):
    """Holiday flag, weekday and day of year. A null date yields 0, -1 and -1, so the ad can still be scored."""

    holidays: Sequence[str] = HOLIDAYS

    def transform(self, ads: DataFrame) -> DataFrame:
        with_calendar = ads.withColumns(
            calendar_columns(F.col("activation_date"), _PREFIX, self.holidays)
        )
        return with_calendar.fillna(-1, CALENDAR_FEATURES)

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(CALENDAR_FEATURES)
