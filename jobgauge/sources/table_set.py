"""A set of Parquet tables with atomic multi-table commits.

A job writes its rows to new directories under ``data/`` and then publishes a small manifest under
``commits/`` that lists the directories of every table. Readers use the latest manifest, so they
never see partial writes, and a failed job needs no rollback. Published files are never modified
or deleted. Only one writer per location is supported at a time.
"""

import copy
import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.types import StructField, StructType

from jobgauge.functions.literals import create_literal_df
from jobgauge.schemas import LONG
from jobgauge.session import run_in_parallel
from jobgauge.sources.files import Folder

_COMMIT_COLUMN = "_commit"


class Table(NamedTuple):
    """A table's schema and optional upsert key, by which later rows supersede earlier ones."""

    schema: StructType
    key: Sequence[str] = ()


class _Part(NamedTuple):
    folders: list[str]
    rows: int


class TableSet:
    """A snapshot of the tables at a location, as of the latest commit when opened or written to.

    Attributes:
        notes: Cached metadata that is expensive to compute. Persisted with the next commit.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        commits = [
            name for name in self._folder.names("commits") if name.endswith(".json")
        ]
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "linked": []}
        self._staged: list[tuple[str, _Part]] = []
        if commits:
            self._state = json.loads(self._folder.read_text(f"commits/{max(commits)}"))
        self.notes: dict[str, Any] = self._state.pop("notes", {})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def names(self) -> list[str]:
        return list(self._state["tables"])

    def key(self, name: str) -> Sequence[str]:
        """Return a table's upsert key columns, which are empty for an unkeyed table."""
        return self._definition(name).key

    def parts(self, name: str) -> list[str]:
        """Return the Parquet paths that make up a table."""
        return [self._locate(part) for part in self._state["tables"][name]["parts"]]

    def has_data(self, name: str) -> bool:
        """Return whether a table has any parts, without running a Spark job."""
        return bool(self.parts(name))

    def unused_parts(self) -> list[str]:
        """List directories orphaned by overwrites and failed jobs, for manual cleanup."""
        referenced_parts = {part for name in self.names for part in self.parts(name)}
        existing_parts = {
            self._locate(f"data/{name}") for name in self._folder.names("data")
        }
        return sorted(existing_parts - referenced_parts)

    def read(self, name: str) -> DataFrame:
        """Read a table. For a keyed table, return only the latest row per key."""
        schema, key = self._definition(name)
        parts = self.parts(name)
        if not key or len(parts) <= 1:
            return self._scan(schema, parts)
        versioned_schema = StructType([*schema, StructField(_COMMIT_COLUMN, LONG)])
        value_columns = [column for column in schema.names if column not in key]
        latest_values = [
            max_by(column, _COMMIT_COLUMN).alias(column) for column in value_columns
        ]
        return (
            self._scan(versioned_schema, parts)
            .groupBy(*key)
            .agg(*latest_values)
            .select(*schema.names)
        )

    def create(self, tables: Mapping[str, Table]) -> None:
        """Create an empty table for each definition that does not exist yet."""
        state = copy.deepcopy(self._state)
        for name, table in tables.items():
            state["tables"].setdefault(name, _to_manifest_entry(table))
        self._publish(state)

    def link(self, name: str, path: str) -> None:
        """Register external Parquet files with a table in place. Already linked paths are ignored."""
        path = self._folder.qualify(path)
        state = copy.deepcopy(self._state)
        if path not in state["linked"]:
            state["linked"].append(path)
            state["tables"][name]["parts"].append(path)
            self._publish(state)

    def stage(
        self, name: str, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Write rows for the next commit to append, and return them read back from storage.

        Other tables in the same commit can then be derived without recomputing ``df``.
        ``extra_columns`` are also written and returned, but are not part of the table schema.
        """
        schema, key = self._definition(name)
        table = Table(
            StructType([*schema, *(df.schema[column] for column in extra_columns)]), key
        )
        part = self._write_part(name, table, df)
        self._staged.append((name, part))
        return self._scan(
            table.schema, [self._locate(folder) for folder in part.folders]
        )

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        clear: Sequence[str] = (),
        move: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Atomically append to, overwrite and truncate tables; return the rows written per table.

        A new table takes the schema of its DataFrame. Rows for a keyed table must have unique keys.
        ``move`` reassigns all files of one table to another. A no-op commit publishes no manifest.
        """
        replace = replace or {}
        dfs_by_table = {**(append or {}), **replace}
        staged_parts, self._staged = self._staged, []
        state = copy.deepcopy(self._state)
        entries = state["tables"]
        write_tasks = []
        for name, df in dfs_by_table.items():
            entry = entries.setdefault(name, _to_manifest_entry(Table(df.schema)))
            write_tasks.append(
                partial(self._write_part, name, _from_manifest_entry(entry), df)
            )
        written_parts = [
            *staged_parts,
            *zip(dfs_by_table, run_in_parallel(self.spark, *write_tasks)),
        ]

        for name in [*replace, *clear]:
            entries[name]["parts"] = []
        for name, part in written_parts:
            entries[name]["parts"] += part.folders
        for source, target in (move or {}).items():
            entries[target]["parts"] += entries[source]["parts"]
            entries[source]["parts"] = []
        self._publish(state)
        return {name: part.rows for name, part in written_parts}

    def _definition(self, name: str) -> Table:
        if name not in self._state["tables"]:
            raise KeyError(f"no table {name!r} at {self._folder.location}")
        return _from_manifest_entry(self._state["tables"][name])

    def _locate(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative, so the location can be moved or copied."""
        return f"{self._folder.location}/{part}" if part.startswith("data/") else part

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read and union ``paths``. Linked paths are read separately, as their partitioning may differ."""
        managed_paths = [path for path in paths if path not in self._state["linked"]]
        path_groups = [[path] for path in paths if path not in managed_paths] + [
            managed_paths
        ]
        dfs = [
            self.spark.read.schema(schema).parquet(*group)
            for group in path_groups
            if group
        ]
        if not dfs:
            return create_literal_df(self.spark, [], schema).limit(0)
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _write_part(self, name: str, table: Table, df: DataFrame) -> _Part:
        folder = f"data/{name}-{uuid.uuid4().hex}"
        df = df.select(*table.schema.names).to(table.schema)
        if table.key:
            df = df.withColumn(_COMMIT_COLUMN, lit(self.version + 1).cast(LONG))
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            self._locate(folder)
        )
        row_count = observation.get["rows"]
        if row_count == 0:
            self._folder.discard(folder)
        return _Part([folder] if row_count else [], row_count)

    def _publish(self, state: dict[str, Any]) -> None:
        if state != self._state:
            state["version"] += 1
            manifest = json.dumps(state | {"notes": self.notes})
            self._folder.publish_text(f"commits/{state['version']:010d}.json", manifest)
            self._state = state


def _to_manifest_entry(table: Table) -> dict[str, Any]:
    return {
        "schema": table.schema.toNullable().jsonValue(),
        "key": list(table.key),
        "parts": [],
    }


def _from_manifest_entry(entry: Mapping[str, Any]) -> Table:
    return Table(StructType.fromJson(entry["schema"]), entry["key"])
