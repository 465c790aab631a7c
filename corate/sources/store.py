"""A store of Parquet tables that are updated together, atomically and at most once per batch.

Data folders are immutable. A transaction becomes visible when its versioned manifest is
published, so a writer that fails midway leaves the previous snapshot readable, and its
uncommitted folders are never read. A store supports a single writer and any number of readers.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corate.scale.filesystem import (
    find_last_glob_match,
    resolve_hadoop_path,
    publish_small_file,
    read_small_file,
)
from corate.scale.lookup import filter_by_keys
from corate.scale.scratch import resolve_output_folder
from corate.sources.layers import Layer, split_layers, write_layer

# This many layers at one level are compacted into one layer at the next. After n merges a table
# therefore has O(log n) layers, and each row has been rewritten O(log n) times.
LAYERS_PER_LEVEL = 4


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``fold`` defines the merge semantics: it reduces rows from several batches to the table's
    rows, for example by summing counts or keeping the latest record per key. It must preserve the
    schema and accept its own output. The default keeps all rows, which makes a merge an append.

    ``key`` is the column used to look up or replace rows, so that only the files for the
    requested keys are accessed. ``options`` are name-value pairs for the Parquet writer.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df
    key: str | None = None
    options: tuple[tuple[str, str], ...] = ()

    @classmethod
    def of_sums(cls, name: str, *keys: str) -> "Table":
        """Define a table that sums all other columns by ``keys``; the first is the lookup key."""

        def sum_by_keys(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(column).alias(column)
                for column in df.columns
                if column not in keys
            )
            return df.groupBy(*keys).agg(*sums).select(*df.columns)

        return cls(name, sum_by_keys, keys[0])


class TableStore:
    """A snapshot of the tables under ``root`` when opened, plus this instance's later changes."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        name = "*" if version is None else f"{version:012d}"
        manifest_path = find_last_glob_match(
            spark, f"{self.root}/_manifests/{name}.json"
        )
        manifest = (
            json.loads(read_small_file(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self._applied: dict[str, int] = manifest.get("applied", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._changing = False
        self._written: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """Create an empty store in a new folder, by default in scratch space."""
        return cls(spark, resolve_output_folder(spark, root))

    def previous(self) -> "TableStore":
        """Open the snapshot before the last commit. Purged data is no longer readable."""
        return TableStore(self.spark, self.root, max(0, self.version - 1))

    def has_applied(self, label: str, sequence: int = 0) -> bool:
        """Return whether ``label`` has been committed with this or a later sequence number."""
        return self._applied.get(label, -1) >= sequence

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders. Its other folders are obsolete."""
        return self._paths(table, self._layers(table))

    def read(
        self,
        table: Table,
        like: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it is missing.

        ``among`` holds key column values to filter by. Only matching rows are merged and returned.
        """
        if not self.has(table):
            if like is None:
                raise KeyError(f"No table {table.name!r} in {self.root}")
            return like.filter(F.lit(False))
        layers, _ = self._split(table, among)
        df = self._scan(table, layers)
        if among is not None:
            df = filter_by_keys(df, among)
        return df if len(layers) <= 1 else table.fold(df)

    @contextmanager
    def change(self, label: str, sequence: int = 0) -> Iterator[None]:
        """Commit all ``merge`` and ``replace`` calls in the block as one atomic transaction."""
        committed = self._tables
        self._tables, self._changing = dict(committed), True
        try:
            yield
            version = self.version + 1
            applied = {**self._applied, label: sequence}
            manifest = {"version": version, "applied": applied, "tables": self._tables}
            path = f"{self.root}/_manifests/{version:012d}.json"
            publish_small_file(self.spark, path, json.dumps(manifest))
            self.version, self._applied, committed = version, applied, self._tables
        finally:
            self._tables, self._changing = committed, False

    def replace(
        self, table: Table, df: DataFrame, among: DataFrame | None = None
    ) -> None:
        """Overwrite the table with ``df``.

        If ``among`` holds key column values, existing rows that match none of them are retained,
        and only the buckets for those values are rewritten.
        """
        unaffected = []
        if among is not None and self.has(table):
            affected, unaffected = self._split(table, among)
            retained_df = filter_by_keys(
                self._scan(table, affected), among, "left_anti"
            )
            df = (
                retained_df if len(affected) <= 1 else table.fold(retained_df)
            ).unionByName(df)
        self._add_layer(table, unaffected, df, level=0)
        self._compact(table)

    def merge(self, table: Table, df: DataFrame) -> DataFrame:
        """Merge a batch into a table and return a scan of the written batch.

        The cost scales with the batch size. ``df`` must already be reduced to the form that
        ``table.fold`` produces.
        """
        if (
            self.has(table)
            and df.schema.simpleString() != self._schema(table).simpleString()
        ):
            raise ValueError(f"The batch does not have the columns of {table.name!r}")
        layer = self._add_layer(table, self._layers(table), df, level=0)
        self._compact(table)
        return self._scan(table, [layer])

    def purge(self, table: Table) -> list[str]:
        """Delete the table's obsolete folders that were written by this instance.

        Readers of earlier versions lose access to that data. Obsolete folders from other runs are
        left in place and returned, so the caller can manage their retention.
        """
        if self._changing:
            raise RuntimeError("A table cannot be purged during a change")
        parent = f"{self.root}/{table.name}"
        live_folders = set(self.folders(table))
        fs, hadoop_path = resolve_hadoop_path(self.spark, parent)
        existing = set()
        for layer in fs.globStatus(hadoop_path.suffix("/*")) or []:
            folder, buckets = layer.getPath(), fs.globStatus(
                layer.getPath().suffix("/*=*")
            )
            suffixes = [f"/{bucket.getPath().getName()}" for bucket in buckets]
            if suffixes or fs.globStatus(folder.suffix("/*.parquet")):
                existing.update(
                    f"{parent}/{folder.getName()}{part}" for part in suffixes or [""]
                )
        for folder in existing & self._written - live_folders:
            fs.delete(resolve_hadoop_path(self.spark, folder)[1], True)
        return sorted(existing - self._written - live_folders)

    def _layers(self, table: Table) -> list[Layer]:
        return [
            Layer(**layer)
            for layer in self._tables.get(table.name, {}).get("layers", [])
        ]

    def _split(
        self, table: Table, among: DataFrame | None
    ) -> tuple[list[Layer], list[Layer]]:
        """Split the table's layers into buckets that may match ``among`` and those that cannot."""
        if among is None or table.key not in among.columns:
            return self._layers(table), []
        key = F.col(table.key).try_cast(self._schema(table)[table.key].dataType)
        return split_layers(self._layers(table), among.select(key.alias("key")))

    def _paths(self, table: Table, layers: list[Layer]) -> list[str]:
        return [
            path
            for layer in layers
            for path in layer.paths(f"{self.root}/{table.name}")
        ]

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._tables[table.name]["schema"])

    def _scan(self, table: Table, layers: list[Layer]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(table))
        return reader.parquet(*self._paths(table, layers), recursiveFileLookup=True)

    def _compact(self, table: Table) -> None:
        for level in count():
            layers = self._layers(table)
            candidates = [layer for layer in layers if layer.level == level]
            if len(candidates) < LAYERS_PER_LEVEL:
                return
            retained = [layer for layer in layers if layer.level != level]
            self._add_layer(
                table, retained, table.fold(self._scan(table, candidates)), level + 1
            )

    def _add_layer(
        self, table: Table, retained: list[Layer], df: DataFrame, level: int
    ) -> Layer:
        if not self._changing:
            raise RuntimeError("Tables can only be written inside TableStore.change")
        folder = f"{self.version + 1:012d}-{uuid.uuid4().hex}"
        parent = f"{self.root}/{table.name}"
        new_layer = write_layer(
            df, table.key, parent, folder, level, **dict(table.options)
        )
        self._written.update(self._paths(table, [new_layer]))
        layers = [layer._asdict() for layer in (*retained, new_layer)]
        self._tables[table.name] = {"schema": df.schema.jsonValue(), "layers": layers}
        return new_layer
