"""File-based tables, written so that an interrupted job can be safely rerun."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at
from pyspark.sql.types import StructType

from tracklake.operators.frames import derive, literal_rows, summarise
from tracklake.operators.ranking import over
from tracklake.operators.upsert import Combine, upsert, upsert_combined
from tracklake.sources import folders

DayPredicate = Callable[[date | None], bool]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _match_any_day(_: date | None) -> bool:
    return True


def _parse_partition_date(name: str) -> date | None:
    return None if name == _NULL_PARTITION else date.fromisoformat(name)


def _key_by_partition_name(copies: Mapping[date | None, int]) -> dict[str, int]:
    return {str(day or _NULL_PARTITION): copy for day, copy in copies.items()}


def _write_commit_marker(
    spark: SparkSession, path: str, version: int, label: str
) -> None:
    """Commit a write. Fails if another writer has used the same version and label."""
    folders.create_marker(spark, f"{path}/_commits/{version:010d}-{label}")


def _list_commits(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the commit labels keyed by version, oldest first."""
    markers = (
        name.split("-", 1) for name in folders.list_names(spark, f"{path}/_commits")
    )
    return {int(version): label for version, label in markers}


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by day (or another period), with per-partition overwrites."""

    spark: SparkSession
    path: str
    schema: str
    column: str = "run_date"
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def partitions(self) -> list[str]:
        """Return the partition values on disk, including empty partitions."""
        prefix = f"{self.column}="
        names = folders.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def fingerprints(self) -> dict[str, str]:
        """Return a hash of each partition's file names, sizes and modification times."""
        if not (partition_values := self.partitions()):
            return {}
        files_df = derive(
            folders.list_data_files(self.spark, self.path),
            name=f"substring_index(path, '/{self.column}=', -1)",
        )
        digests_df = summarise(
            derive(files_df, value="split_part(name, '/', 1)"),
            ["value"],
            digest="hex(bit_xor(xxhash64(name, length, modificationTime)))",
        )
        return dict.fromkeys(partition_values, "empty") | dict(digests_df.collect())

    def read(self, only: Iterable[date | str] | None = None) -> DataFrame:
        """Read the table. If ``only`` is given, prune other partitions before listing files."""
        partition_values = self.partitions()
        if only is not None:
            partition_values = sorted(
                set(partition_values) & {str(value) for value in only}
            )
        if not partition_values:
            return self._no_rows()
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        df = reader.load(
            list(map(self._folder, partition_values)),
            basePath=self.path,
            **self.options,
        )
        return self._in_declared_order(df)

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalanced so small partitions get one file and large ones get several."""
        rebalanced_df = self._in_declared_order(df).hint("rebalance", self.column)
        self._writer(rebalanced_df).partitionBy(self.column).save(
            self.path, mode="append"
        )

    def replace(
        self, df: DataFrame, empty_partitions: Iterable[date | str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate ``empty_partitions``."""
        writer = self._writer(self._in_declared_order(df)).partitionBy(self.column)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        for value in empty_partitions:
            empty_df = self._no_rows().drop(self.column)
            self._writer(empty_df).save(self._folder(value), mode="overwrite")

    def _folder(self, value: date | str) -> str:
        return f"{self.path}/{self.column}={value}"

    def _no_rows(self) -> DataFrame:
        return literal_rows(self.spark, [], self.schema)

    def _in_declared_order(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.options)


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table that is overwritten in full, possibly with rows derived from itself.

    Each snapshot is written to an inactive directory and committed with a versioned marker file, so
    the previous snapshot stays readable during a write and after a failed one. Writes rotate through
    ``copies`` directories to bound storage. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    copies: int = 3
    # Cache the schemas of versions written by this instance to avoid reading a Parquet footer.
    _schemas: dict[int, StructType] = field(
        default_factory=dict, init=False, compare=False
    )

    def exists(self) -> bool:
        return self._version() > 0

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, so a rerun can skip completed writes."""
        return list(_list_commits(self.spark, self.path).values())

    def location(self) -> str:
        """Return the directory of the current snapshot."""
        version = self._version()
        if version == 0:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._folder(version)

    def read(self) -> DataFrame:
        schema = self._schemas.get(self._version())
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location())

    def replace(self, df: DataFrame, label: str = "write") -> DataFrame:
        """Commit ``df`` as the new snapshot and return it, read back from storage."""
        version = self._version() + 1
        df.write.parquet(self._folder(version), mode="overwrite")
        _write_commit_marker(self.spark, self.path, version, label)
        self._schemas[version] = df.schema
        return self.read()

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``updates_df`` by ``key``, creating the table if it does not exist."""
        return self.replace(
            upsert(self.read(), updates_df, key) if self.exists() else updates_df
        )

    def _version(self) -> int:
        return max(_list_commits(self.spark, self.path), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % self.copies}"


@dataclass(frozen=True)
class PartitionedSnapshotTable:
    """Like :class:`SnapshotTable`, but partitioned by a nullable date ``column``.

    A subset of partitions can be overwritten atomically without rewriting the rest. Each partition
    has its own ``copies``, and every commit writes a small manifest listing the active ones.
    """

    spark: SparkSession
    path: str
    column: str = "run_date"
    copies: int = 3

    def exists(self) -> bool:
        return bool(self.labels())

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, so a rerun can skip completed writes."""
        return list(_list_commits(self.spark, self.path).values())

    def locations(self) -> dict[date | None, str]:
        """Return the directory of each partition's active copy."""
        return {day: self._folder(day, copy) for day, copy in self._state()[1].items()}

    def read(self, only: DayPredicate = _match_any_day) -> DataFrame:
        """Read the partitions matching ``only``, pruning the rest before listing files."""
        schema, active_copies = self._state()
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [
            self._folder(day, copy) for day, copy in active_copies.items() if only(day)
        ]
        if not paths:
            return literal_rows(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/days")
        return reader.parquet(*paths).selectExpr(*schema.names)

    def replace(
        self, df: DataFrame, label: str = "write", only: DayPredicate = _match_any_day
    ) -> DataFrame:
        """Overwrite the partitions matching ``only`` with ``df`` and return the updated table."""
        active_copies = self._state()[1]
        next_copies = {
            day: (active_copies.get(day, -1) + 1) % self.copies
            for day in self._days_on_disk()
        }
        files_before = self._files(
            day_copy for day_copy in next_copies.items() if only(day_copy[0])
        )
        self._write(df, next_copies, mode="overwrite", partitionOverwriteMode="dynamic")
        # File names are unique per write, which distinguishes new output from a stale copy.
        files_after = self._files(
            (day, next_copies.get(day, 0)) for day in self._days_on_disk() if only(day)
        )
        written_copies = {
            day: next_copies.get(day, 0)
            for day in files_after
            if files_after[day] != files_before.get(day, [])
        }
        unchanged_copies = {
            day: copy for day, copy in active_copies.items() if not only(day)
        }
        self._publish(df.schema, unchanged_copies | written_copies, label)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append to the active copies. An interrupted append may leave some rows visible."""
        active_copies = self._state()[1]
        self._write(df, active_copies, mode="append")
        self._publish(
            df.schema, dict.fromkeys(self._days_on_disk(), 0) | active_copies, "append"
        )

    def _write(
        self, df: DataFrame, copies: Mapping[date | None, int], **options: str
    ) -> None:
        copy_map = from_json(
            lit(json.dumps(_key_by_partition_name(copies))), "map<string, int>"
        )
        partition_name = coalesce(col(self.column).cast("string"), lit(_NULL_PARTITION))
        output_df = df.withColumn(
            "copy", coalesce(try_element_at(copy_map, partition_name), lit(0))
        )
        writer = output_df.hint("rebalance", self.column).write.partitionBy(
            self.column, "copy"
        )
        writer.save(f"{self.path}/days", "parquet", **options)

    def _publish(
        self, schema: StructType, copies: Mapping[date | None, int], label: str
    ) -> None:
        version = len(self.labels()) + 1
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "copies": _key_by_partition_name(copies),
        }
        folders.write_lines(
            self.spark, f"{self.path}/_states/{version}", [json.dumps(manifest)]
        )
        _write_commit_marker(self.spark, self.path, version, label)

    def _state(self) -> tuple[StructType | None, dict[date | None, int]]:
        if not (version := len(self.labels())):
            return None, {}
        manifest = json.loads(
            folders.read_lines(self.spark, f"{self.path}/_states/{version}")[0]
        )
        copies = {
            _parse_partition_date(name): copy
            for name, copy in manifest["copies"].items()
        }
        return StructType.fromJson(manifest["schema"]), copies

    def _days_on_disk(self) -> list[date | None]:
        table = PartitionedTable(self.spark, f"{self.path}/days", "", self.column)
        return list(map(_parse_partition_date, table.partitions()))

    def _files(
        self, copies: Iterable[tuple[date | None, int]]
    ) -> dict[date | None, list[str]]:
        return {
            day: folders.list_names(self.spark, self._folder(day, copy))
            for day, copy in copies
        }

    def _folder(self, day: date | None, copy: int) -> str:
        return f"{self.path}/days/{self.column}={day or _NULL_PARTITION}/copy={copy}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A large table that supports frequent small upserts without a full rewrite each time.

    Each upsert is stored as a delta alongside ``base`` and merged at read time, so the write cost is
    proportional to its size. Deltas are compacted into the base once there are ``max_changes`` of
    them or they account for ``max_share`` of the table's bytes.

    ``combine`` reduces the rows for each key and must be independent of row order and batching. Rows
    that create or overwrite the table must already be reduced. Without ``combine``, a delta's rows
    replace all earlier rows with the same key.
    """

    base: SnapshotTable
    key: Sequence[str]
    combine: Combine | None = None
    max_changes: int = 200
    max_share: float = 0.25

    def exists(self) -> bool:
        return self.base.exists()

    def version(self) -> str:
        """Return a version string that changes with every commit."""
        return f"{len(self.base.labels())}+{self._change_count()} writes"

    def read(self) -> DataFrame:
        base_df = self.base.read()
        delta_count = self._change_count()
        return (
            self._with_changes(base_df, delta_count, base_df.schema)
            if delta_count
            else base_df
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, discarding pending deltas, and return the stored rows."""
        return self.base.replace(df)

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, creating the table if needed, and return the stored updates."""
        if not self.exists():
            return self.replace(updates_df)
        spark = self.base.spark
        base_df = self.base.read()
        delta_version = self._change_count() + 1
        delta_path = f"{self._changes_folder()}/_change={delta_version}"
        updates_df.write.parquet(delta_path, mode="overwrite")

        new_columns = [
            column for column in updates_df.schema if column.name not in base_df.columns
        ]
        is_bulk = self._share_of_changes() >= self.max_share
        if new_columns or delta_version >= self.max_changes or is_bulk:
            merged_schema = StructType([*base_df.schema, *new_columns])
            self.replace(
                self._with_changes(base_df, delta_version, merged_schema, is_bulk)
            )
        else:
            _write_commit_marker(spark, self._changes_folder(), delta_version, "upsert")
        return spark.read.schema(updates_df.schema).parquet(delta_path)

    def _changes_folder(self) -> str:
        """Return the delta directory, which base readers ignore and each new snapshot resets."""
        return f"{self.base.location()}/_changes"

    def _change_count(self) -> int:
        return len(_list_commits(self.base.spark, self._changes_folder()))

    def _share_of_changes(self) -> float:
        spark = self.base.spark
        total_bytes = folders.get_size_in_bytes(spark, self.base.location())
        return folders.get_size_in_bytes(spark, self._changes_folder()) / total_bytes

    def _with_changes(
        self, base_df: DataFrame, count: int, schema: StructType, is_bulk: bool = False
    ) -> DataFrame:
        root = self._changes_folder()
        delta_paths = [f"{root}/_change={version}" for version in range(1, count + 1)]
        reader = self.base.spark.read.schema(
            StructType(list(schema)).add("_change", "integer")
        )
        deltas_df = reader.option("basePath", root).parquet(*delta_paths)
        if self.combine:
            return upsert_combined(
                base_df, deltas_df.drop("_change"), self.key, self.combine, is_bulk
            )
        ranked_df = derive(deltas_df, _age=f"rank() {over(self.key, ['_change DESC'])}")
        return upsert(
            base_df, ranked_df.filter("_age = 1").drop("_age", "_change"), self.key
        )
