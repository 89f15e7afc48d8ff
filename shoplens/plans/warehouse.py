"""Tables stored as Parquet folders under one warehouse root.

``namespace.table`` lives at ``<root>/<namespace>/<table>``; report snapshots
are partitioned by ``ingestion_date`` so a day's row is one small partition
that can be replaced on its own.  Tables are read with their declared schema,
which restores the declared column order (Spark lists partition columns last).

Plain Parquet enforces no key, NOT NULL or length constraint, so every write
of report rows validates them first (``shoplens.operators.quality``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shoplens.operators.quality import assert_no_violations, constraint_violations
from shoplens.schemas import TableContract

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class KeyConflict(ValueError):
    """An insert found rows already stored under the same key."""


class TableExists(ValueError):
    """A fail-if-exists write found the table already there."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.  Resolving a binary-file read checks the path
    and lists its metadata on the spot; no Spark job runs."""
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


class Warehouse:
    """Named tables under ``root`` (any URI every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def exists(self, table: str) -> bool:
        """Whether the table's folder exists.  Tables written by Spark carry a
        ``_SUCCESS`` marker, so one stat answers without listing a large
        table; the folder itself is checked only when the marker is absent."""
        path = self.path(table)
        return path_exists(self.spark, f"{path}/_SUCCESS") or path_exists(self.spark, path)

    # --- definition and reading -------------------------------------------------

    def ensure(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> bool:
        """Create ``table`` empty with ``schema`` unless it exists; True if created."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return True

    def register(self, table: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> str:
        """Expose the table to SQL as ``namespace.table`` (an external table
        at its folder), creating the namespace if absent; refreshes the
        catalog's view of its files and partitions.  Returns the name."""
        namespace, name = table.split(".", 1) if "." in table else ("default", table)
        qualified = f"`{namespace}`.`{name}`"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet {parts} "
                       f"LOCATION '{self.path(table)}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{namespace}.{name}")
        return f"{namespace}.{name}"

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; with ``schema``, typed and ordered as declared."""
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    # --- fact tables ---------------------------------------------------------------

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents only after every row has been written.

        The rows go once to a new folder beside the table; then the folders
        change places, so a parse error or a lost job leaves the old table as it
        was.  The old contents stay under ``_replaced`` in the warehouse until
        storage retention removes them.
        """
        self.switch(table, self.stage(table, df))

    def stage(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write the table's next contents to a new folder, for ``switch``; returns the folder."""
        new = f"{self.root}/_new/{table}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(new)
        return new

    def discard(self, path: str) -> None:
        """Delete a folder of intermediate rows that the caller has written in this run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def switch(self, table: str, new: str) -> None:
        """Let the staged folder ``new`` take the table's place."""
        old = f"{self.root}/_replaced/{new.rsplit('/', 1)[-1]}"
        if self.exists(table):
            self._move(self.path(table), old)
        try:
            self._move(new, self.path(table))
        except OSError:
            if path_exists(self.spark, old):
                self._move(old, self.path(table))
            raise

    def _move(self, source: str, target: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        source, target = hadoop.Path(source), hadoop.Path(target)
        system = source.getFileSystem(self.spark._jsc.hadoopConfiguration())
        system.mkdirs(target.getParent())
        if not system.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def write(self, table: str, df: DataFrame, mode: str = "replace") -> None:
        """Write a loaded table in ``replace``, ``append`` or ``fail`` mode;
        ``fail`` raises ``TableExists`` and changes nothing when the table is
        already there."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}, not {mode!r}")
        if mode == "replace":
            self.replace(table, df)
        elif mode == "append":
            self.append(table, df)
        else:
            if self.exists(table):
                raise TableExists(f"table {table} already exists")
            df.write.mode("errorifexists").parquet(self.path(table))

    # --- keyed report snapshots ----------------------------------------------------------

    def _bind(self, rows: DataFrame, contract: TableContract) -> DataFrame:
        """Bind incoming columns by position to the declared columns, in the types they came in."""
        names = contract.schema.fieldNames()
        if len(rows.columns) != len(names):
            raise ValueError(f"{contract.name}: {len(rows.columns)} columns given, "
                             f"{len(names)} declared")
        return rows.toDF(*names)

    def validate(self, rows: DataFrame, contract: TableContract) -> DataFrame:
        """Rows in the declared types, after checking every declared constraint
        (raises ``ConstraintViolation``; nothing is written).  The check comes
        before the cast, which could turn a number that is too large into one
        that fits."""
        bound = self._bind(rows, contract)
        assert_no_violations(constraint_violations(bound, contract), contract.name)
        return bound.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                              for f in contract.schema.fields])

    def conflicting_keys(self, table: str, bound: DataFrame, contract: TableContract) -> list:
        """Up to five keys of ``bound`` already stored in ``table``."""
        if not self.exists(table):
            return []
        stored = self.read(table, contract.schema).select(*contract.key)
        clash = stored.join(bound.select(*contract.key), list(contract.key), "left_semi")
        return [tuple(r) for r in clash.distinct().limit(5).collect()]

    def insert_snapshot(self, table: str, rows: DataFrame, contract: TableContract,
                        on_conflict: str = "error") -> None:
        """Append report rows keyed by ``contract.key``.

        A key already stored raises ``KeyConflict`` and leaves the table
        unchanged, unless ``on_conflict='update'``, which replaces those days.
        """
        if on_conflict not in ("error", "update"):
            raise ValueError("on_conflict must be 'error' or 'update'")
        bound = self.validate(rows, contract)
        if on_conflict == "error":
            keys = self.conflicting_keys(table, bound, contract)
            if keys:
                raise KeyConflict(f"{table}: rows for {keys} already exist")
        self.store_checked(table, bound, contract, replace=on_conflict == "update")

    def upsert_snapshot(self, table: str, rows: DataFrame, contract: TableContract) -> None:
        """Insert or replace the incoming days' rows; other days stay.

        Dynamic partition overwrite replaces exactly the partitions present in
        ``rows``, so repeating an upsert changes nothing and an empty input
        writes nothing.
        """
        self.store_checked(table, self.validate(rows, contract), contract, replace=True)

    def store_checked(self, table: str, checked: DataFrame, contract: TableContract,
                      replace: bool) -> None:
        """Write rows that ``validate`` returned, without checking them again.

        ``replace`` puts them in place of the same days' stored rows; otherwise
        they are added.
        """
        self.ensure(table, contract.schema, contract.key)
        writer = checked.write.partitionBy(*contract.key)
        if not replace:
            writer.mode("append").parquet(self.path(table))
        elif checked.limit(1).count():
            (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .parquet(self.path(table)))
