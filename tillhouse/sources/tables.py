"""Versioned Parquet tables that can be overwritten from their own data and read by any tool as plain directories.

Spark's overwrite mode deletes before it writes, so a failure loses the table and a job cannot read what it replaces.
Dynamic partition overwrite also retains partitions that should have become empty. Writes therefore go to a staging
directory next to the table. Once a write is complete and committed to the log, its partitions are swapped in::

    orders/order_date=2025-05-01/part-....snappy.parquet       current data only
    _versions/orders/log/0000000007.json                       what commit 7 added and replaced
    _versions/orders/7-3f9c.../old/order_date=2025-05-01/...   the files that it replaced

Files are never deleted. :meth:`Table.superseded` lists the directories that a retention policy may remove.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import literal_frame, quote_columns, union_all
from tillhouse.sources.folders import Folder, Journal, Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A few hundred megabytes for the widest rows. Only takes effect when a task's input could not be split further.
_MAX_ROWS_PER_FILE = 5_000_000


class WriteTransaction(NamedTuple):
    """A writer ID and sequence number. A table applies each transaction once, so retries are idempotent."""

    writer: str
    number: int


def _parse_partition_value(dir_name: str) -> str | None:
    value = unquote(dir_name.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def _stringify_partitions(partitions: Collection[Any]) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}


class Table:
    """A snapshot of a Snappy Parquet table, as of when it was opened or last written through this object.

    A *partition* is a value of the first ``partition_by`` column. Reads include at least the columns in
    ``schema``, so a table that does not exist yet reads as empty. A plain Parquet directory written by other
    tools is adopted in place. New files are sorted by ``sort_by``.

    A table supports one writer at a time; a write fails if another writer has committed since it was opened.
    Repeating a committed transaction is a no-op. A DataFrame created before a write fails if it needs a file
    that the write replaced; pass ``version`` to :meth:`read` to get the earlier rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.partition_by = list(partition_by)
        self._declared_schema = schema
        self._sort_by = list(sort_by)
        self.path = str(path).rstrip("/")
        parent, separator, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent if separator else ".")
        self._versions = f"_versions/{self._name}"
        self._log = Journal(spark, f"{self._parent.path}/{self._versions}/log")

    @property
    def version(self) -> int:
        return self._log.version

    def write_id(self, version: int) -> str | None:
        """Return a version's unique ID, which distinguishes it from the same version number in a recreated table."""
        return (
            self._log.state_at(version).get("id") if version <= self.version else None
        )

    def folders(self) -> list[str]:
        """Return the partition directory names, or the file names if the table is unpartitioned."""
        return sorted(self._places(self.version, self._log.newest()))

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions as strings."""
        return (
            {_parse_partition_value(dir_name) for dir_name in self.folders()}
            if self.partition_by
            else set()
        )

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Collect the distinct partition values in ``df``. These are dates or hash buckets, so cardinality is low."""
        return {
            row[0]
            for row in df.selectExpr(f"string(`{self.partition_by[0]}`)")
            .distinct()
            .collect()
        }

    def changed_since(self, version: int) -> set[str | None]:
        """Return the partitions written or dropped after ``version``, or the file names if unpartitioned."""
        commits = self._writes(version, self.version)
        return {
            _parse_partition_value(name)
            for commit in commits
            for name in commit["replaced"] + commit["made"] + commit["grown"]
        }

    def remembers(self, version: int) -> bool:
        """Return whether the files of an earlier version are still available to read."""
        required_dirs = (
            self._of(commit, "old")
            for commit in self._writes(version, self.version)
            if commit["replaced"]
        )
        return 0 < version <= self.version and all(
            map(self._parent.exists, required_dirs)
        )

    def built_from(self, source: Table) -> int:
        """Return the version of ``source`` that this table was last computed from, or 0 if unknown."""
        return (
            self._log.state.get("sources", {}).get(source.path, 0)
            if self._parent.exists(self._name)
            else 0
        )

    def has_taken(self, txn: WriteTransaction | None) -> bool:
        return (
            txn is not None
            and self._log.state.get("steps", {}).get(txn.writer, -1) >= txn.number
        )

    def read(
        self, partitions: Collection[Any] | None = None, *, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before their files are listed."""
        schema = self._stored_schema()
        if self._declared_schema:
            schema = _merge_schemas(
                schema, StructType.fromDDL(self._declared_schema), self.path
            )
        if not schema:
            raise FileNotFoundError(
                f"no table at {self.path}, and no schema to read it as empty"
            )
        return self._scan(
            "parquet", schema, partitions, self.version if version is None else version
        )

    def count(self) -> int:
        """Return the row count, which Spark reads from the Parquet footers."""
        return self.read().count()

    def files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition columns of each data file, without opening the files."""
        binary_file_schema = StructType.fromDDL(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        partition_schema = self.read([]).select(*self.partition_by).schema
        files_df = self._scan(
            "binaryFile",
            StructType([*binary_file_schema, *partition_schema]),
            None,
            self.version,
        )
        return files_df.select("path", "length", *self.partition_by)

    def append(
        self,
        df: DataFrame,
        txn: WriteTransaction | None = None,
        *,
        arrange: bool = True,
    ) -> None:
        """Append rows. New columns are added to the schema and read as null in existing rows.

        Pass ``arrange=False`` to skip the rebalance shuffle that sizes the files if ``df`` is already partitioned.
        """
        self.replace([], df, txn, arrange=arrange)

    def overwrite(
        self,
        df: DataFrame,
        txn: WriteTransaction | None = None,
        *,
        arrange: bool = True,
        sources: Sequence[Table] = (),
    ) -> None:
        """Replace all rows with ``df``, which may be computed from ``sources`` or from this table itself."""
        self._write(
            df, None, txn, arrange, {source.path: source.version for source in sources}
        )

    def replace(
        self,
        partitions: Collection[Any],
        df: DataFrame,
        txn: WriteTransaction | None = None,
        *,
        arrange: bool = True,
        sources: Sequence[Table] = (),
    ) -> None:
        """Drop the given partitions and add ``df`` in a single commit. Other partitions keep their files."""
        source_versions = self._log.state.get("sources", {}) | {
            source.path: source.version for source in sources
        }
        self._write(
            df, _stringify_partitions(partitions), txn, arrange, source_versions
        )

    def settled(self) -> Table:
        """Finish moving the last commit's files into place and return this table. Writers call this first.

        A write interrupted after its commit is visible through this class immediately, but only becomes fully
        visible to other tools after this call.
        """
        commit = self._log.state
        if not commit or not self._parent.exists(self._of(commit, "new")):
            return self
        old_dir = self._of(commit, "old")
        new_dir = self._of(commit, "new")
        if commit["whole"]:
            if self._parent.exists(self._name):
                self._parent.move(self._name, old_dir)
            self._parent.move(new_dir, self._name)
            return self
        for name in set(commit["replaced"]) - set(self._parent.children(old_dir)):
            self._parent.move(f"{self._name}/{name}", f"{old_dir}/{name}")
        for name in self._parent.children(new_dir):
            if name in commit["grown"]:
                self._add_files(f"{new_dir}/{name}", f"{self._name}/{name}")
            else:
                self._parent.move(f"{new_dir}/{name}", f"{self._name}/{name}")
        self._parent.move(new_dir, self._of(commit, "_done"))
        return self

    def superseded(
        self, keep_versions: int = 2, *, writer_is_stopped: bool = False
    ) -> list[str]:
        """List directories of replaced files and failed writes that the latest ``keep_versions`` versions do not use.

        A write staged for the next version may still be in progress, so it is skipped unless ``writer_is_stopped``.
        """
        stale_dirs = []
        for name in self._parent.children(self._versions):
            version = name.partition("-")[0]
            old_dir = f"{self._versions}/{name}/old"
            new_dir = f"{self._versions}/{name}/new"
            if version.isdigit() and (
                int(version) <= self.version or writer_is_stopped
            ):
                if name != self.write_id(int(version)):
                    stale_dirs.append(new_dir)
                elif int(
                    version
                ) <= self.version - keep_versions + 1 and not self._parent.exists(
                    new_dir
                ):
                    stale_dirs.append(old_dir)
        return [
            f"{self._parent.path}/{directory}"
            for directory in stale_dirs
            if self._parent.exists(directory)
        ]

    def _of(self, commit: dict[str, Any], subdir: str) -> str:
        return f"{self._versions}/{commit['id']}/{subdir}"

    def _writes(self, from_version: int, to_version: int) -> list[dict[str, Any]]:
        """Return the commits after ``from_version``, up to and including ``to_version``, newest first."""
        return [
            self._log.state_at(version)
            for version in range(to_version, from_version, -1)
        ]

    def _places(self, version: int, latest_version: int) -> dict[str, list[str]]:
        """Map each partition or file in ``version`` to the directories that contain it as of ``latest_version``.

        If the latest commit may still be moving files, repeat the listing until it is stable.
        """
        latest_commit = self._log.state_at(latest_version)
        previous_locations = None
        while True:
            move_pending = bool(latest_commit) and self._parent.exists(
                self._of(latest_commit, "new")
            )
            locations = self._list_places(version, latest_version, move_pending)
            if not move_pending or locations == previous_locations:
                return locations
            previous_locations = locations

    def _list_places(
        self, version: int, latest_version: int, move_pending: bool
    ) -> dict[str, list[str]]:
        locations = {name: [self._name] for name in self._parent.children(self._name)}
        latest_commit, unmoved = self._log.state_at(latest_version), set()
        if move_pending:
            unmoved = set(latest_commit["replaced"]) - set(
                self._parent.children(self._of(latest_commit, "old"))
            )
            locations = {
                name: directories
                for name, directories in locations.items()
                if name not in unmoved
            }
            for name in (
                self._parent.children(self._of(latest_commit, "new"))
                if version == latest_version
                else ()
            ):
                locations.setdefault(name, []).append(self._of(latest_commit, "new"))
        for commit in self._writes(version, latest_version):
            for name in commit["made"]:
                locations.pop(name, None)
            for name in commit["replaced"]:
                locations[name] = [
                    (
                        self._name
                        if commit is latest_commit and name in unmoved
                        else self._of(commit, "old")
                    )
                ]
        return locations

    def _scan(
        self,
        file_format: str,
        schema: StructType,
        partitions: Collection[Any] | None,
        version: int,
    ) -> DataFrame:
        partition_filter = (
            None if partitions is None else _stringify_partitions(partitions)
        )
        paths_by_base = defaultdict(list)
        latest_version = self._log.newest()
        for name, directories in self._places(version, latest_version).items():
            for directory in (
                directories
                if partition_filter is None
                or _parse_partition_value(name) in partition_filter
                else ()
            ):
                paths_by_base[f"{self._parent.path}/{directory}"].append(
                    f"{self._parent.path}/{directory}/{name}"
                )
        reader = self.spark.read.format(file_format).schema(schema)
        scans = [
            reader.load(paths, basePath=base_path)
            for base_path, paths in paths_by_base.items()
        ]
        if self._log.newest() != latest_version:
            # Retry: a concurrent commit may have moved files during the listing.
            return self._scan(file_format, schema, partitions, version)
        if any(commit["grown"] for commit in self._writes(version, latest_version)):
            file_version_expr = r"try_cast(regexp_extract(_metadata.file_name, r'^part-v(\d+)', 1) AS int)"
            scans = [
                scan.filter(f"coalesce({file_version_expr}, 0) <= {version}")
                for scan in scans
            ]
        dfs = [scan.selectExpr(*quote_columns(schema.names)) for scan in scans]
        return union_all(dfs) if dfs else literal_frame(self.spark, [], schema)

    def _stored_schema(self) -> StructType:
        return (
            StructType.fromJson(self._log.state["schema"])
            if self._log.state
            else self._adopted_schema
        )

    @cached_property
    def _adopted_schema(self) -> StructType:
        """The merged schema of the existing files written by another tool."""
        return (
            self.spark.read.parquet(self.path, mergeSchema=True).schema
            if self.folders()
            else StructType()
        )

    def _write(
        self,
        df: DataFrame,
        partitions_to_drop: Collection | None,
        txn: WriteTransaction | None,
        arrange: bool,
        source_versions: dict[str, int],
    ) -> None:
        """Stage the files, commit, and move them into place. If ``partitions_to_drop`` is None, drop all partitions."""
        if self.settled().has_taken(txn):
            return
        existing = set(self.folders())
        retained = (
            set()
            if partitions_to_drop is None
            else {
                name
                for name in existing
                if _parse_partition_value(name) not in partitions_to_drop
            }
        )
        schema = (
            _merge_schemas(self._stored_schema(), df.schema, self.path)
            if retained
            else df.schema
        )
        if arrange:
            # Adaptive query execution coalesces small partitions and splits large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self._sort_by)
        commit = {"id": f"{self.version + 1}-{uuid4().hex[:12]}"}
        writer = df.write.options(
            compression="snappy", maxRecordsPerFile=_MAX_ROWS_PER_FILE
        )
        writer.parquet(
            f"{self._parent.path}/{self._of(commit, 'new')}",
            partitionBy=self.partition_by,
        )
        written = set(self._parent.children(self._of(commit, "new")))
        commit |= {
            "schema": schema.jsonValue(),
            "whole": not retained,
            "replaced": sorted(existing - retained),
            "made": sorted(written - retained),
            "grown": sorted(written & retained),
            "steps": self._log.state.get("steps", {})
            | ({txn.writer: txn.number} if txn else {}),
            "sources": source_versions,
        }
        self._log.commit(commit)
        self.settled()

    def _add_files(self, source: str, target: str) -> None:
        """Move files into an existing partition, tagging each file name with the version that added it."""
        for name in self._parent.children(source):
            if "=" in name:
                self._add_files(f"{source}/{name}", f"{target}/{name}")
            else:
                self._parent.move(
                    f"{source}/{name}",
                    f"{target}/part-v{self.version}{name.removeprefix('part')}",
                )


def _merge_schemas(schema: StructType, other: StructType, path: str) -> StructType:
    """Extend ``schema`` with the columns found only in ``other``. Shared columns must have the same type."""
    for field in other:
        if field.name in schema.names:
            existing_type = schema[field.name].dataType.simpleString()
            new_type = field.dataType.simpleString()
            if existing_type != new_type:
                raise TypeError(
                    f"column {field.name} of {path} is {existing_type}, not {new_type}"
                )
    return StructType(
        [*schema, *(field for field in other if field.name not in schema.names)]
    )
