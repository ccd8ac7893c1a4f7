"""Tables that a stream keeps up to date, one version per batch.

A batch writes its rows to new folders and then a small table that lists, for each
part of the state, the folders that make it up. Readers take the latest complete
list, so they see whole batches only, and a batch that was interrupted leaves nothing
visible. Once a part has many folders, the batch merges them into one and lists only
that: reading costs the same after ten batches and after ten thousand. Older folders
stay for readers of earlier versions and can be deleted once nobody uses those.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.incremental import _exists

#: Folders of a part before they are merged.
MERGE_AFTER = 8


@dataclass
class Part:
    """How a part of the state is stored: rows only added (no ``merge``), totals that ``merge`` sums up again, or a
    small table that each batch replaces."""

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    replaced: bool = False


@dataclass
class StreamState:
    spark: SparkSession
    root: str
    parts: dict[str, Part]
    merge_after: int = field(default=MERGE_AFTER)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def _complete(self, version: str) -> bool:
        return _exists(self.spark, f"{self.root}/versions/{version}/_SUCCESS")

    def latest(self, before: str | None = None) -> str | None:
        """The latest complete version, or the latest one that sorts before another."""
        path = f"{self.root}/versions"
        if not _exists(self.spark, path):
            return None
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = sorted((s.getPath().getName() for s in found), reverse=True)
        return next((n for n in names if (before is None or n < before) and self._complete(n)), None)

    def _folders(self, version: str | None) -> dict[str, list[str]]:
        out = {name: [] for name in self.parts}
        if version is not None:
            for row in self.spark.read.parquet(f"{self.root}/versions/{version}").orderBy("part", "folder").collect():
                out[row["part"]].append(row["folder"])
        return out

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.parts[name].schema)
        return self.spark.read.schema(self.parts[name].schema).parquet(*(f"{self.root}/{name}/{folder}" for folder in folders))

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """One part as of a version, the latest by default. Parts with ``merge`` come merged."""
        rows, merge = self._read(name, self._folders(version or self.latest())[name]), self.parts[name].merge
        return merge(rows) if merge else rows

    def commit(self, version: str, rows: dict[str, DataFrame]) -> None:
        """Adds a batch to the state as it was before ``version``. Versions are sorted as texts."""
        folders = self._folders(self.latest(before=version))
        for name, part in self.parts.items():
            rows[name].write.mode("overwrite").parquet(f"{self.root}/{name}/{version}")
            folders[name] = [version] if part.replaced else [*folders[name], version]
            if part.merge and len(folders[name]) > self.merge_after:
                part.merge(self._read(name, folders[name])).write.mode("overwrite").parquet(f"{self.root}/{name}/{version}-merged")
                folders[name] = [f"{version}-merged"]
        listed = self.spark.createDataFrame([(name, folder) for name, found in folders.items() for folder in found], "part string, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/{version}")

    def process(self, batch_id: int, make: Callable[[str], dict[str, DataFrame]]) -> None:
        """Runs one micro-batch exactly once: a batch that is repeated after its version was completed changes nothing."""
        version = f"{batch_id:012d}"
        if not self._complete(version):
            self.commit(version, make(version))
