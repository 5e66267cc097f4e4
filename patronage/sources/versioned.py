"""A Parquet table with atomic commits, whose write cost scales with the update size rather than the table size."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.session import create_literal_df
from patronage.sources import files

# Append-only tables are compacted only to reduce small segments. Above this size, the rewrite is not worth its cost.
MAX_APPENDED_MERGE_BYTES = 8 * 2**30


@dataclass(frozen=True)
class Rollup:
    """Aggregates to one row per key, using one SQL expression per column. Results can be re-aggregated."""

    keys: Sequence[str]
    aggregates: dict[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *[F.expr(sql).alias(name) for name, sql in self.aggregates.items()]
        )


class Segment(NamedTuple):
    """An immutable directory of data from commits up to `version`. `level` counts its rounds of compaction."""

    version: int
    level: int
    name: str
    n_bytes: int


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as segment directories that are tracked in a manifest.

    A commit writes only its own rows and then the manifest, which alternates between two files. An interrupted write
    therefore leaves the table unchanged, and commits are idempotent per version. Assumes a single writer.

    The table is the union of its segments, aggregated by `rollup` if set. Once `merge_every` segments accumulate at one
    level, they are compacted into one segment at the next level, so segment count and write amplification grow
    logarithmically with the number of commits. Rows are sorted by `sort_by` to enable data skipping on that column.
    """

    spark: SparkSession = field(repr=False)
    path: str
    ddl: str
    rollup: Rollup | None = None
    merge_every: int = 8
    sort_by: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable | None":
        """Open the table at `path` from its manifest, or return None if there is no manifest."""
        manifest = _read_manifest(spark, path)
        return manifest and cls(
            spark,
            path,
            manifest["ddl"],
            manifest["rollup"] and Rollup(**manifest["rollup"]),
        )

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first.

        The latest commit always has its own segment. Unreferenced directories can be deleted.
        """
        return [Segment(*entry) for entry in self._manifest()["segments"]]

    def note(self) -> Any:
        """Return the metadata stored with the latest commit."""
        return self._manifest()["note"]

    def latest_version(self) -> int | None:
        return max((segment.version for segment in self.segments()), default=None)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read_segments(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments without applying the rollup."""
        if not segments:
            return create_literal_df(self.spark, [], self.ddl).limit(0)
        return self.spark.read.schema(self.ddl).parquet(
            *[files.join(self.path, segment.name) for segment in segments]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table at its latest commit, unaffected by later commits."""
        segments = self.segments()
        rows = self.read_segments(segments)
        return (
            self.rollup(rows).select(rows.columns)
            if self.rollup and len(segments) > 1
            else rows
        )

    def commit(
        self, version: int, changes: DataFrame, note: Any = None, replace: bool = False
    ) -> bool:
        """Commit `changes` as `version`, overwriting all existing rows if `replace` is set.

        Returns False without writing if the table is already at or past `version`.
        """
        manifest = self._manifest()
        segments = [Segment(*entry) for entry in manifest["segments"]]
        if segments and version <= segments[-1].version:
            return False
        retained_segments = [] if replace else self._merged(segments)
        manifest = {
            "number": manifest["number"] + 1,
            "ddl": self.ddl,
            "rollup": self.rollup and asdict(self.rollup),
            "segments": [*retained_segments, self._write(changes, version, level=0)],
            "note": note,
        }
        files.write_json(
            self.spark, _manifest_path(self.path, manifest["number"]), manifest
        )
        return True

    def _manifest(self) -> dict[str, Any]:
        return _read_manifest(self.spark, self.path) or {
            "number": 0,
            "segments": [],
            "note": None,
        }

    def _merged(self, segments: list[Segment]) -> list[Segment]:
        merge_factor = max(self.merge_every, 2)
        older = segments[:-merge_factor]
        newest = segments[-merge_factor:]
        if len(newest) < merge_factor or newest[0].level != newest[-1].level:
            return segments
        if (
            not self.rollup
            and sum(segment.n_bytes for segment in newest) > MAX_APPENDED_MERGE_BYTES
        ):
            return segments
        return self._merged(
            [
                *older,
                self._write(
                    self.read_segments(newest), newest[-1].version, newest[0].level + 1
                ),
            ]
        )

    def _write(self, rows: DataFrame, version: int, level: int) -> Segment:
        name = f"{version}_{level}_{uuid.uuid4().hex}"
        rows = (self.rollup(rows) if self.rollup else rows).select(
            StructType.fromDDL(self.ddl).names
        )
        (
            rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        ).write.parquet(files.join(self.path, name))
        return Segment(
            version, level, name, files.size(self.spark, files.join(self.path, name))
        )


def _manifest_path(path: str, sequence_number: int) -> str:
    return files.join(path, f"_manifest_{sequence_number % 2}.json")


def _read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    manifests = [
        files.read_json(spark, _manifest_path(path, slot)) for slot in range(2)
    ]
    return max(
        filter(None, manifests), key=lambda manifest: manifest["number"], default=None
    )
