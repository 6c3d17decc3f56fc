"""Track ingested files so that each is processed exactly once."""

from collections.abc import Callable

from pyspark.sql import functions as F

from dealcast.sources.filesystem import list_files
from dealcast.sources.versions import StoredTable


class DeliveryChangedError(ValueError):
    """An ingested file was modified or deleted, invalidating the data derived from it."""


class DeliveryLog:
    """File ingestion log for one or more feeds. Files discovered together form a delivery, numbered from 1."""

    def __init__(self, table: StoredTable):
        self.table = table

    def latest(self) -> int:
        """Return the latest delivery number, or 0 if none has been logged."""
        return (
            self.table.read().agg(F.max("delivery")).first()[0]
            if self.table.exists()
            else 0
        )

    def record(
        self,
        feed: str,
        path: str,
        *,
        must_stay: bool,
        check: Callable[[list[str]], None] | None = None,
    ) -> None:
        """Log any new files under ``path`` as the next delivery.

        Raises :class:`DeliveryChangedError` if a logged file's size or modification time has changed, or if the file
        is missing and ``must_stay`` is set. ``check`` validates the new files first. If it raises, nothing is logged,
        so the files can be fixed and resubmitted.
        """
        files_df = list_files(self.table.spark, path)
        if self.table.exists():
            logged_df = (
                self.table.read().filter(F.col("feed") == feed).select(files_df.columns)
            )
            expected_df = (
                logged_df
                if must_stay
                else logged_df.join(files_df, "path", "left_semi")
            )
            if changed_file := expected_df.exceptAll(files_df).first():
                raise DeliveryChangedError(
                    f"{changed_file.path} has changed or gone since {self.table.path} logged it"
                )
            files_df = files_df.join(logged_df, "path", "left_anti")
        if not files_df.isEmpty():
            if check:
                check([row.path for row in files_df.collect()])
            next_id = self.latest() + 1
            self.table.append(
                files_df.withColumns({"feed": F.lit(feed), "delivery": F.lit(next_id)}),
                f"delivery {next_id}",
            )

    def paths(self, feed: str, since: int = 1) -> list[str]:
        """Return a feed's sorted file paths from delivery ``since`` onward (inclusive)."""
        if not self.table.exists():
            return []
        files_df = self.table.read().filter(
            (F.col("feed") == feed) & (F.col("delivery") >= since)
        )
        return sorted(row.path for row in files_df.select("path").collect())
