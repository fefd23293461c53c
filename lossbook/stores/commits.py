"""Output directories with atomic commits.

A job writes its datasets to a new subdirectory and then creates an empty marker file. Readers only
load commits that have a marker, so they never see partial output, and an interrupted job can tell which
writes completed. Committing requires no renames or deletes, so it is also safe on object stores::

    <root>/_commits/000000002.update.<token>.<label>
    <root>/000000002-<token>/<dataset>/part-...

Each directory supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.filesystem import Folder
from lossbook.session import empty_table, map_concurrently

_COMMIT_NAME = re.compile(r"[0-9]{9}-[0-9a-f]{32}")


@dataclass(frozen=True)
class Commit:
    """A completed write. A snapshot replaces all earlier commits; an update appends to them."""

    sequence: int
    label: str
    is_snapshot: bool
    path: str


class CommitFolder:
    """An output directory updated through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = Folder(spark, f"{self.root}/_commits")
        self._known: list[Commit] = []

    def history(self) -> list[Commit]:
        """Return all commits, oldest first. Markers are immutable, so later calls only list new ones."""
        commits = list(self._known) or [
            self._parse(marker) for marker in self._markers.names()
        ]
        while new_markers := self._markers.names(f"{len(commits):09d}.*"):
            commits += map(self._parse, new_markers)
        self._known = commits
        return commits

    def live(self) -> list[Commit]:
        """Return the commits that make up the current state: the latest snapshot and all later updates."""
        commits = self.history()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.is_snapshot
        ]
        return commits[max(snapshot_indices, default=0) :]

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with ``label`` in the full history, or None."""
        return next(
            (commit for commit in reversed(self.history()) if commit.label == label),
            None,
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned commit directories, which are safe to delete while no job is running."""
        live_paths = {commit.path for commit in self.live()}
        names = filter(_COMMIT_NAME.fullmatch, Folder(self.spark, self.root).names())
        return [
            f"{self.root}/{name}"
            for name in names
            if f"{self.root}/{name}" not in live_paths
        ]

    @contextmanager
    def commit(self, label: str, *, snapshot: bool = False) -> Iterator[str]:
        """Yield a new directory path to write datasets to, and commit it if the block exits without error."""
        initial_history = self.history()
        commit_type = "snapshot" if snapshot else "update"
        marker = f"{len(initial_history):09d}.{commit_type}.{uuid.uuid4().hex}.{quote(label, safe='')}"
        yield self._parse(marker).path
        if self.history() != initial_history:
            raise RuntimeError(
                f"Another job wrote to {self.root} meanwhile; nothing was published."
            )
        self._markers.touch(marker)

    def read(
        self,
        dataset: str,
        schema: StructType,
        commits: list[Commit] | None = None,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read ``dataset`` from ``commits`` (default: the live commits). The result is empty if none contain it."""
        paths = [
            f"{commit.path}/{dataset}"
            for commit in (self.live() if commits is None else commits)
            if Folder(self.spark, commit.path).contains(dataset)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(**options)
            .load(paths)
        )

    def _parse(self, marker: str) -> Commit:
        sequence, commit_type, token, label = marker.split(".", 3)
        return Commit(
            int(sequence),
            unquote(label),
            commit_type == "snapshot",
            f"{self.root}/{sequence}-{token}",
        )


def parse_commit_sequence(commit_path: str) -> int:
    """Extract the sequence number from the path of a pending or completed commit."""
    return int(commit_path.rpartition("/")[2].partition("-")[0])


def write_dataset(
    df: DataFrame, commit_path: str, dataset: str, **options: str
) -> DataFrame:
    """Write ``df`` as Parquet to a pending commit and read it back."""
    path = f"{commit_path}/{dataset}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_datasets(
    commit_path: str, datasets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write independent datasets concurrently and read them back."""
    spark = next(iter(datasets.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_dataset(datasets[name], commit_path, name), datasets
    )
    return dict(zip(datasets, written_dfs))
