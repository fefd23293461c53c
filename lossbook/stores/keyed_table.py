"""A Parquet-backed table that supports upserts by key."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.filesystem import Folder
from lossbook.schemas import INT
from lossbook.session import empty_table, materialize, task_count, temporary_tables
from lossbook.stores.commits import CommitFolder, parse_commit_sequence, write_dataset

MAX_VERSIONS = 16
_MANIFEST_FILE = "_contents.json"


class _Manifest(NamedTuple):
    """Maps each non-empty bucket to the commits that contain its rows, oldest first."""

    bucket_count: int
    holders: dict[str, list[str]]


class KeyedTable:
    """A table in which a write replaces all stored rows that share a key with an incoming row.

    Keys must not be null. Rows are hash-partitioned into buckets and sorted by key within each one.
    A write stores only the keys it changes, and a lookup or merge reads only the buckets for its keys.
    A bucket that reaches ``max_versions`` versions is compacted by the next write. The first write
    fixes the number of ``buckets``, which defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        dataset: str = "rows",
        buckets: int | None = None,
        max_versions: int = MAX_VERSIONS,
    ):
        self.folder = CommitFolder(spark, root)
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._dataset = dataset
        self._buckets = buckets
        self._max_versions = max_versions

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        manifest = self._contents()
        return self._current(manifest, manifest.holders).drop("_sequence")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``."""
        manifest = self._contents()
        keys_df = keys_df.select(*self._key).to(
            StructType([self._schema[name] for name in self._key])
        )
        buckets = [
            f"bucket={row[0]}"
            for row in keys_df.select(self._bucket(manifest)).distinct().collect()
        ]
        return (
            self._current(manifest, buckets)
            .join(keys_df, self._key, "left_semi")
            .select(*self._schema.names)
        )

    def written_by(self, commit_path: str) -> DataFrame:
        """Return the rows written by an open or completed commit, including any since superseded."""
        df = self._scan([f"{commit_path}/{self._dataset}"])
        return df.filter(
            F.col("_sequence") == parse_commit_sequence(commit_path)
        ).select(*self._schema.names)

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert ``df`` by key. If ``label`` is already committed, do nothing and return ``False``."""
        return self._write_once(label, lambda path: df)

    def merge(
        self,
        changes_df: DataFrame,
        label: str,
        aggregates: Sequence[Column],
        by: Sequence[str] = (),
    ) -> bool:
        """Merge ``changes_df`` into the stored rows, at most once per label.

        ``aggregates`` first reduce the changes, which are saved in the commit, and then combine
        them with the stored rows into one row per key. ``by`` lists additional grouping columns
        for tables with multiple rows per key.
        """

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self._key, *by).agg(*aggregates)

        def build_merged_rows(path: str) -> DataFrame:
            if not self.folder.live():
                return aggregate_by_key(changes_df)
            aggregated_df = write_dataset(aggregate_by_key(changes_df), path, "changes")
            return aggregate_by_key(
                self.lookup(aggregated_df).unionByName(aggregated_df)
            )

        return self._write_once(label, build_merged_rows)

    def write_into(
        self, commit_path: str, df: DataFrame, *, replace_all: bool = False
    ) -> None:
        """Write ``df`` as part of an open commit in this table's folder."""
        manifest = self._no_contents() if replace_all else self._contents()
        to_compact = [
            bucket
            for bucket, commits in manifest.holders.items()
            if len(commits) >= self._max_versions
        ]
        df = df.to(self._schema).withColumn(
            "_sequence", F.lit(parse_commit_sequence(commit_path))
        )
        target = Folder(self._spark, f"{commit_path}/{self._dataset}")
        with temporary_tables(self._spark):
            if to_compact:
                df = materialize(df)
                df = df.unionByName(
                    self._current(manifest, to_compact).join(df, self._key, "left_anti")
                )
            # Buckets use the same hash as Spark's partitioner, so each task writes one file.
            bucketed_df = df.repartition(manifest.bucket_count, *self._key).withColumn(
                "bucket", self._bucket(manifest)
            )
            writer = bucketed_df.sortWithinPartitions(
                "bucket", *self._key
            ).write.partitionBy("bucket")
            writer.parquet(target.path, compression="zstd")

        bucket_commits = {
            bucket: names
            for bucket, names in manifest.holders.items()
            if bucket not in to_compact
        }
        for bucket in target.names("bucket=*"):
            bucket_commits[bucket] = [
                *bucket_commits.get(bucket, []),
                posixpath.basename(commit_path),
            ]
        target.write_text(
            _MANIFEST_FILE,
            json.dumps(manifest._replace(holders=bucket_commits)._asdict()),
        )

    def unused_folders(self) -> list[str]:
        """List the commit folders with no current rows. They are safe to delete while no job is running."""
        in_use = {
            f"{self.folder.root}/{name}"
            for names in self._contents().holders.values()
            for name in names
        }
        superseded = [
            commit.path
            for commit in self.folder.live()[:-1]
            if commit.path not in in_use
        ]
        return sorted(superseded + self.folder.unused_folders())

    def _write_once(self, label: str, build_rows: Callable[[str], DataFrame]) -> bool:
        if self.folder.find(label):
            return False
        with self.folder.commit(label) as path:
            self.write_into(path, build_rows(path))
        return True

    def _no_contents(self) -> _Manifest:
        return _Manifest(self._buckets or task_count(self._spark), {})

    def _contents(self) -> _Manifest:
        for commit in reversed(self.folder.live()):
            dataset = Folder(self._spark, f"{commit.path}/{self._dataset}")
            if dataset.contains(_MANIFEST_FILE):
                return _Manifest(**json.loads(dataset.read_text(_MANIFEST_FILE)))
        return self._no_contents()

    def _bucket(self, manifest: _Manifest) -> Column:
        return F.pmod(F.hash(*self._key), F.lit(manifest.bucket_count))

    def _current(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        """Return the current rows in ``buckets``, using a key-only scan to exclude superseded rows."""
        version_paths = [
            [
                f"{self.folder.root}/{name}/{self._dataset}/{bucket}"
                for name in manifest.holders.get(bucket, [])
            ]
            for bucket in buckets
        ]
        df = self._scan([path for paths in version_paths for path in paths])
        newer_paths = [path for paths in version_paths for path in paths[1:]]
        if not newer_paths:
            return df
        newer_df = self._scan(newer_paths).select(*self._key, "_sequence")
        is_superseded = [
            df["_sequence"] < newer_df["_sequence"],
            *(df[name] == newer_df[name] for name in self._key),
        ]
        return df.join(newer_df, is_superseded, "left_anti")

    def _scan(self, paths: list[str]) -> DataFrame:
        storage_schema = StructType([*self._schema]).add("_sequence", INT)
        if not paths:
            return empty_table(self._spark, storage_schema)
        return self._spark.read.schema(storage_schema).parquet(
            *paths, recursiveFileLookup=True
        )
