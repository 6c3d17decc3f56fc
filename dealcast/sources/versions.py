"""Versioned outputs with atomic replace and append.

Every write goes to a new subfolder and becomes visible only once a small commit file references it. Readers use the
latest commit, so an interrupted job leaves the last complete version in place. Nothing is overwritten or deleted;
superseded subfolders are left to the storage's retention policy.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.sources.filesystem import (
    create_json,
    list_names,
    read_json,
    generate_unique_name,
)

MAX_PENDING_UPSERTS = 8
# Compaction merges this many appended parts of the same generation into one part of the next generation. After n
# appends, both the number of parts and the number of times each row has been rewritten are O(log n).
MERGED_PARTS = 8
# Number of recent tags retained to detect duplicate writes. A retry only ever repeats the last write.
REMEMBERED_TAGS = 32
COMMITS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Commit:
    """Metadata for one version: its parts (subfolders), recent write tags, and each part's compaction generation."""

    version: int = 0
    parts: list[str] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    schema: dict | None = None
    generations: dict[str, int] = field(default_factory=dict)


class VersionedFolder:
    """A folder that exposes only its latest committed version to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> Commit:
        """Return the latest commit. Commits are grouped into numbered folders to avoid listing them all."""
        commits_dir = f"{self.path}/_commits"
        for folder in [
            *(
                f"{commits_dir}/{name}"
                for name in reversed(list_names(self.spark, commits_dir))
                if name.isdigit()
            ),
            commits_dir,
        ]:
            if commit_files := [
                name
                for name in list_names(self.spark, folder)
                if name.endswith(".json")
            ]:
                return Commit(**read_json(self.spark, f"{folder}/{commit_files[-1]}"))
        return Commit()

    def exists(self) -> bool:
        return self.latest().version > 0

    def has(self, tag: str) -> bool:
        """Return whether ``tag`` is among the current version's recent write tags."""
        return tag in self.latest().tags

    def location(self) -> str:
        """Return the path of the most recently committed subfolder."""
        return f"{self.path}/{self._committed().parts[-1]}"

    def publish(self, write: Callable[[str], None], tag: str | None = None) -> str:
        """Call ``write`` to create a subfolder, commit it as the current version, and return its path."""
        return self._commit(write, self.latest(), keep=[], tags=[tag] if tag else [])

    def _committed(self) -> Commit:
        commit = self.latest()
        if not commit.parts:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return commit

    def _commit(
        self,
        write: Callable[[str], None],
        after: Commit,
        keep: list[str],
        tags: list[str],
        schema: dict | None = None,
        generation: int = 0,
    ) -> str:
        version = after.version + 1
        part = generate_unique_name(f"v{version:08d}")
        write(f"{self.path}/{part}")
        generations = {
            retained_part: after.generations.get(retained_part, 0)
            for retained_part in keep
        } | {part: generation}
        commit = Commit(
            version, [*keep, part], tags[-REMEMBERED_TAGS:], schema, generations
        )
        folder = f"{self.path}/_commits/{version // COMMITS_PER_FOLDER:08d}"
        create_json(self.spark, f"{folder}/{version:08d}.json", asdict(commit))
        return f"{self.path}/{part}"


class StoredTable(VersionedFolder):
    """A Parquet table that can be replaced or appended to."""

    def read(self) -> DataFrame:
        commit = self._committed()
        return self._scan(commit, commit.parts)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the result read back from storage."""
        self._write(df, self.latest(), keep=[], tags=[tag] if tag else [])
        return self.read()

    def ensure(
        self, tag: str, build: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Return the table, first rebuilding it with ``build`` if it lacks ``tag`` or ``refresh`` is set."""
        return (
            self.replace(build(), tag) if refresh or not self.has(tag) else self.read()
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` idempotently, skipping the write if a recent one used the same tag."""
        commit = self.latest()
        if tag not in commit.tags:
            self._write(df, commit, keep=commit.parts, tags=[*commit.tags, tag])
        self._compact()

    def _compact(self) -> None:
        while len((commit := self.latest()).parts) >= MERGED_PARTS:
            older_parts, recent_parts = (
                commit.parts[:-MERGED_PARTS],
                commit.parts[-MERGED_PARTS:],
            )
            generation, *other_generations = {
                commit.generations.get(part, 0) for part in recent_parts
            }
            if other_generations:
                break
            self._write(
                self._scan(commit, recent_parts),
                commit,
                older_parts,
                commit.tags,
                generation + 1,
            )

    def insert_missing(self, df: DataFrame, key: str, tag: str) -> None:
        """Append the rows of ``df`` whose key is not yet in the table. ``df`` must be unique on ``key``."""
        if self.exists():
            df = df.join(self.read().select(key), key, "left_anti").select(df.columns)
        self.append(df, tag)

    def _scan(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _write(
        self,
        df: DataFrame,
        after: Commit,
        keep: list[str],
        tags: list[str],
        generation: int = 0,
    ) -> None:
        self._commit(
            df.write.parquet, after, keep, tags, df.schema.jsonValue(), generation
        )


class KeyedTable(StoredTable):
    """A merge-on-read table that returns the latest row for each key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        commit = self._committed()
        base_df, *update_dfs = (self._scan(commit, [part]) for part in commit.parts)
        if not update_dfs:
            return base_df
        all_updates_df = update_dfs[0].withColumn("_update", F.lit(0))
        for sequence_number, update_df in enumerate(update_dfs[1:], start=1):
            all_updates_df = all_updates_df.union(
                update_df.withColumn("_update", F.lit(sequence_number))
            )
        latest_df = all_updates_df.groupBy(self.key).agg(
            F.max_by(F.struct(base_df.columns), "_update").alias("_row")
        )
        return (
            base_df.join(all_updates_df, self.key, "left_anti")
            .unionByName(latest_df.select("_row.*"))
            .select(base_df.columns)
        )

    def upsert(self, changes_df: DataFrame, tag: str) -> None:
        """Upsert rows, once per tag. ``changes_df`` must have unique, non-null keys.

        Only the changes are written. They are compacted into the base table once enough upserts accumulate.
        """
        self.append(changes_df, tag)

    def _compact(self) -> None:
        commit = self.latest()
        if len(commit.parts) > 1 + MAX_PENDING_UPSERTS:
            self._write(self.read(), commit, keep=[], tags=commit.tags)
