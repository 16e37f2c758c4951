"""Lake tables: directories of plain files, updated with the write-audit-publish pattern.

A table is stored at ``<root>/<layer>/<job>/<name>``, which contains exactly its current rows, so
any tool can read it. Writes go to ``<root>/_staging`` first, so a failed or rejected write leaves
the table unchanged. Replaced data is deleted if the same run wrote it. Data from earlier runs is
never deleted: it is archived under ``<root>/_replaced``, subject to the storage retention policy.

Each table supports one writer at a time. Publishing takes a few renames, during which the table
cannot be read; if it is interrupted, the next write completes it.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.text import column_named
from cupel.sources.folders import Location, ManagedFolder
from cupel.sources.schemas import conform_to_schema
from cupel.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, scratch_folder

STORAGE_FORMATS = ("parquet", "orc")

KEY_BUCKET = "key_bucket"
"""Partition column of tables that are merged by key. It is not exposed in their rows."""

_METADATA_FILE = "_table.json"
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. ``notes`` holds writer metadata that persists between runs."""

    columns: dict
    format: str
    partition_by: list[str]
    notes: dict = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def read(
        self, folder: Location, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        paths = (
            [folder] if partitions is None else [folder / name for name in partitions]
        )
        reader = folder.spark.read.format(self.format).schema(self.schema)
        df = reader.option("basePath", folder.uri).load(
            [p.uri for p in paths if p.exists()]
        )
        return (
            df.select(*map(column_named, self.schema.names))
            if self.partition_by
            else df
        )


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers."""

    folder: ManagedFolder
    layout: Layout
    row_count: int
    observed: list

    def read(self) -> DataFrame:
        return self.layout.read(self.folder)

    def partitions(self) -> list[str]:
        """Return the paths of the non-empty partitions, such as ``year=2025/month=3``."""
        paths = [""]
        for _ in self.layout.partition_by:
            children = (
                (path, name) for path in paths for name in (self.folder / path).names()
            )
            paths = [
                f"{path}/{name}".lstrip("/") for path, name in children if "=" in name
            ]
        return paths

    def discard(self) -> None:
        self.folder.remove()


class Table:
    """A lake table. Use :meth:`Lake.table` to get an instance."""

    def __init__(self, lake: "Lake", layer: str, job: str, name: str):
        self.lake = lake
        self.layer = layer
        self.job = job
        self.name = name
        self.location, self._staging, self._replaced = (
            lake.root / f"{prefix}{layer}/{job}/{name}"
            for prefix in ("", "_staging/", "_replaced/")
        )
        self._clearing, self._filling = (
            self._staging / "clearing",
            self._staging / "filling",
        )
        self._last_write: str | None = None
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self.layout() is not None

    def layout(self) -> Layout | None:
        if self._clearing.exists() or self._filling.exists():
            raise BlockingIOError(
                f"{self.location.uri} is being published, or needs recover()"
            )
        metadata = _read_metadata(self.location)
        return metadata and Layout(**metadata["layout"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the published rows. The result is valid until a later write replaces them.

        If ``partitions`` are given, such as ``day=2025-03-01``, only those directories are listed.
        """
        layout = self.layout()
        if layout is None:
            raise FileNotFoundError(f"no table is published at {self.location.uri}")
        df = layout.read(self.location, partitions)
        return df.drop(KEY_BUCKET) if "keys" in layout.notes else df

    def stage(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        observe: Sequence[Column] = (),
        **notes,
    ) -> StagedWrite:
        """Write rows to staging, computing the row count and ``observe`` metrics in one pass."""
        folder = ManagedFolder(self._staging, "write-")
        observation = Observation()
        layout = Layout(
            rows.schema.jsonValue(), self.lake.format, list(partition_by), notes
        )
        metrics = [m.alias(f"m{i}") for i, m in enumerate([F.count("*"), *observe])]
        try:
            writer = rows.observe(observation, *metrics).write.options(
                **NO_SUCCESS_MARKER_OPTIONS
            )
            writer.partitionBy(*partition_by).save(folder.uri, layout.format)
        except Exception:
            folder.remove()
            raise
        metric_values = observation.get
        row_count, *observed = (metric_values[f"m{i}"] for i in range(len(metrics)))
        return StagedWrite(folder, layout, row_count, observed)

    def publish(
        self, staged: StagedWrite, replacing: Sequence[str] | None = None
    ) -> None:
        """Commit a staged write, overwriting the table or only the partitions in ``replacing``."""
        current_layout = self.recover()
        if replacing is None or not self.location.exists():
            self._commit(staged, [_WHOLE_TABLE])
            return
        staged_layout = staged.layout
        storage_spec = staged_layout.format, staged_layout.partition_by
        if (
            current_layout is None
            or (current_layout.format, current_layout.partition_by) != storage_spec
        ):
            staged.discard()
            raise ValueError(
                f"{self.location.uri} is no {staged_layout.format} table split by "
                f"{staged_layout.partition_by}, and can become one only by a full overwrite"
            )
        layout = replace(
            current_layout, notes=current_layout.notes | staged_layout.notes
        )
        self._commit(replace(staged, layout=layout), [*replacing, _METADATA_FILE])

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        allow_schema_change: bool = True,
    ) -> int:
        """Overwrite the whole table and return the number of rows written.

        If ``allow_schema_change`` is false, new columns or type changes raise ``SchemaMismatch``
        and missing columns are filled with nulls.
        """
        current_layout = self.recover()
        if current_layout and not allow_schema_change:
            rows = conform_to_schema(rows, current_layout.schema)
        staged = self.stage(rows, partition_by)
        self.publish(staged)
        return staged.row_count

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch: int | None = None,
    ) -> int:
        """Append rows and return the row count. Replaying a committed ``batch`` ID is a no-op."""
        if current_layout := self.recover():
            if "keys" in current_layout.notes:
                raise ValueError(f"{self.location.uri} is kept by key; use upsert")
            if batch is not None and batch <= current_layout.notes.get(
                "last_batch", -1
            ):
                return 0
            rows = conform_to_schema(rows, current_layout.schema)
            partition_by = current_layout.partition_by
        staged = self.stage(
            rows, partition_by, **({} if batch is None else {"last_batch": batch})
        )
        if current_layout and not staged.row_count:
            staged.discard()
        else:
            self.publish(staged, replacing=[])
        return staged.row_count

    def recover(self) -> Layout | None:
        """Complete any interrupted commit and return the table's layout."""
        for pending_dir in (self._clearing, self._filling):
            if pending_dir.exists():
                metadata = _read_metadata(pending_dir) or _read_metadata(self.location)
                self._move_in(metadata["write"], metadata["replaces"])
        return self.layout()

    def _commit(self, staged: StagedWrite, replaced_paths: list[str]) -> None:
        if (_read_metadata(self.location) or {}).get("write") != self._last_write:
            self._own = set()
        unowned_paths = (
            () if _WHOLE_TABLE in self._own else set(replaced_paths) - self._own
        )
        can_delete_archive = not any(
            (self.location / path).exists() for path in unowned_paths
        )

        archive_dir = ManagedFolder(
            self._replaced, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-"
        )
        metadata = {
            "layout": asdict(staged.layout),
            "write": archive_dir.name,
            "replaces": replaced_paths,
        }
        (staged.folder / _METADATA_FILE).create_text(json.dumps(metadata))
        staged.folder.move_to(self._clearing)
        self._move_in(archive_dir.name, replaced_paths)

        self._last_write = archive_dir.name
        self._own.update(replaced_paths)
        if can_delete_archive:
            archive_dir.remove()

    def _move_in(self, write_id: str, replaced_paths: Sequence[str]) -> None:
        """Archive the replaced paths, then move the staged files into the table.

        Each step is idempotent, and the pending directory's name indicates which one runs next.
        """
        archive_dir = self._replaced / write_id
        if self._clearing.exists():
            for path in replaced_paths:
                if (old_location := self.location / path).exists():
                    old_location.move_to(archive_dir / path)
            self._clearing.move_to(self._filling)
        self._filling.merge_into(self.location)
        if self._filling.exists():
            self._filling.move_to(archive_dir / "_emptied")


class Lake:
    """A collection of tables under one root directory.

    ``format`` is the file format for writes. ``key_buckets`` is the number of hash buckets for new
    tables that are merged by key; choose it so that rewriting one bucket is cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        format: str = "parquet",
        key_buckets: int = 8,
    ):
        if format not in STORAGE_FORMATS:
            raise ValueError(
                f"unknown storage format {format!r}; choose from {STORAGE_FORMATS}"
            )
        self.spark = spark
        self.root = Location(spark, root)
        self.format = format
        self.key_buckets = key_buckets
        self._tables: dict[tuple[str, str, str], Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, format: str = "parquet") -> "Lake":
        """Create an empty lake in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, scratch_folder(spark, "lake").uri, format)

    def table(self, layer: str, job: str, name: str) -> Table:
        key = (layer, job, name)
        if key not in self._tables:
            self._tables[key] = Table(self, *key)
        return self._tables[key]

    def read(self, layer: str, job: str, name: str) -> DataFrame:
        return self.table(layer, job, name).read()

    def store(self, layer: str, job: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(layer, job, name)
        table.overwrite(rows)
        return table.read()


def _read_metadata(folder: Location) -> dict | None:
    file = folder / _METADATA_FILE
    return json.loads(file.read_text()) if file.exists() else None
