"""The output folder of a job: its tables, CSV exports, models and reports."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dealcast.sources.csv_files import write_csv
from dealcast.sources.filesystem import create_json, read_json
from dealcast.sources.scratch import new_scratch_path
from dealcast.sources.versions import KeyedTable, StoredTable, VersionedFolder

log = logging.getLogger(__name__)


class Workspace:
    """Named outputs under one folder. Defaults to a scratch folder that lasts only until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output"))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/tables/{name}")

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/tables/{name}", key)

    def model(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/models/{name}")

    def export(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/exports/{name}")

    def landing(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/landing/{name}")

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as CSV files with headers, and return their folder."""
        return self.export(name).publish(lambda path: write_csv(df, path))

    def report(self, name: str, /, **metrics: Any) -> None:
        """Log a job's metrics and save them as JSON."""
        log.info("%s: %s", name, metrics)
        self._report(name).publish(
            lambda path: create_json(self.spark, f"{path}/report.json", metrics)
        )

    def read_report(self, name: str) -> dict[str, Any]:
        return read_json(self.spark, f"{self._report(name).location()}/report.json")

    def _report(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/reports/{name}")
