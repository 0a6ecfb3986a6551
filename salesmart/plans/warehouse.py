"""The warehouse: a catalog database of managed Parquet tables.

Operations on its tables:

* ``create`` makes an empty table from a named schema unless it exists;
* ``create_as`` materialises a query unless the table exists;
* ``rebuild`` replaces a table as a whole, keeping the old one if the build fails;
* ``append`` inserts rows by column name, keeping duplicates;
* ``overwrite`` replaces a flat table's rows, keeping its schema;
* ``delete_days`` drops day partitions of the history;
* ``replace_days`` swaps in new rows for a set of days, touching no other day;
* ``clear`` empties tables without dropping them;
* ``run_sql`` runs a list of statements with bound parameters.

The history is partitioned by ``purchase_date`` and created with the table
option ``partitionOverwriteMode=dynamic``, so an overwrite replaces only the
days present in the written rows and leaves the old files in place if the
write fails.  Writes select columns by name in the table's order, because
Spark's insert is positional and keeps the partition column last.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.functions.days import check_day
from salesmart.schemas import partition_columns_for, schema_for
from salesmart.session import fresh_name, run_folder

DAY = "purchase_date"


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A catalog database whose files live under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        if location is None:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
            )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in its own folder under the shared folder."""
        return cls(spark, fresh_name(f"sm_{label}"), run_folder(spark, label))

    def own_folder(self, name: str) -> str:
        """A folder inside this warehouse's own location, for files it manages itself."""
        location = self.location
        if location is None:
            rows = self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
            location = next(r[1] for r in rows if r[0] == "Location")
        return f"{location.rstrip('/')}/_files/{name}"

    # -- names and reads -------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Every row of a table, columns in the declared order of its schema."""
        df = self.spark.table(self.name(table))
        if columns is None:
            try:
                columns = schema_for(table).fieldNames()
            except KeyError:
                columns = df.columns
        return df.select(*columns)

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    def is_partitioned_by_day(self, table: str) -> bool:
        cols = self.spark.catalog.listColumns(f"{self.database}.{table}")
        return any(c.name == DAY and c.isPartition for c in cols)

    # -- creation --------------------------------------------------------

    def create(
        self,
        table: str,
        schema: T.StructType | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> str:
        """Create an empty table from a named schema unless it exists.

        ``stg_x`` takes the schema of ``x``.  The history table is partitioned by
        day and overwrites only the days it is given.
        """
        schema = schema or schema_for(table)
        partition_by = list(partition_by) if partition_by is not None else partition_columns_for(table)
        clauses = ["USING parquet"]
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
            clauses.append("OPTIONS ('partitionOverwriteMode' = 'dynamic')")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl_columns(schema)}) "
            + " ".join(clauses)
        )
        return self.name(table)

    def create_as(self, df: DataFrame, table: str) -> bool:
        """Materialise ``df`` as ``table`` only if it does not exist; True if it was created."""
        if self.exists(table):
            return False
        df.write.format("parquet").mode("ignore").saveAsTable(self.name(table))
        return True

    def rebuild(self, df: DataFrame, table: str) -> None:
        """Replace a flat ``table`` with ``df``: build it beside the old one, then swap the names.

        The old table is dropped only when the new one has its name.  If a run
        stopped during the swap, the next rebuild first gives the table that was left
        its name back, so some complete version exists at all times.
        """
        following, previous = f"{table}__next", f"{table}__old"
        for left in (previous, following):
            if self.exists(left) and not self.exists(table):
                self._rename(left, table)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(left)}")
        df.write.format("parquet").mode("errorifexists").saveAsTable(self.name(following))
        if self.exists(table):
            self._rename(table, previous)
        self._rename(following, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(previous)}")

    def _rename(self, table: str, to: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(to)}")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def drop_all(self, prefix: str, but: str | None = None) -> None:
        """Drop the tables whose names begin with ``prefix``, except ``but``."""
        for table in self.spark.catalog.listTables(self.database):
            if table.name.startswith(prefix) and table.name != but:
                self.drop(table.name)

    def stage(self, df: DataFrame, table: str) -> None:
        """Store ``df`` as a new flat ``table``, which appears only when it is complete."""
        building = fresh_name(table)
        df.write.format("parquet").mode("errorifexists").saveAsTable(self.name(building))
        self._rename(building, table)

    # -- row changes -----------------------------------------------------

    def _ordered(self, df: DataFrame, table: str) -> DataFrame:
        target = self.columns(table)
        missing = [c for c in target if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {table} lack columns {missing}")
        return df.select(*target)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows by column name; existing rows and duplicates stay."""
        self._ordered(df, table).write.insertInto(self.name(table), overwrite=False)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace the rows of a flat table, creating it from its schema if needed."""
        if not self.exists(table):
            self.create(table)
        if self.is_partitioned_by_day(table):
            raise ValueError(f"{table} is partitioned; use replace_days")
        self._ordered(df, table).write.insertInto(self.name(table), overwrite=True)

    def _require_dynamic(self, table: str) -> None:
        props = {
            r["key"]: r["value"]
            for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        }
        desc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        storage = " ".join(str(r["data_type"]) for r in desc if r["col_name"] == "Storage Properties")
        if "partitionOverwriteMode=dynamic" not in storage and props.get(
            "partitionOverwriteMode"
        ) != "dynamic":
            raise ValueError(
                f"{table} must be created with OPTIONS (partitionOverwriteMode 'dynamic'); "
                "an overwrite would otherwise wipe every other day"
            )

    def day_partitions(self, table: str) -> list[str]:
        """The days that hold files in a day-partitioned table (catalog metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        out = []
        for r in rows:
            value = r[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
        return out

    def delete_days(self, table: str, days: Iterable[str]) -> None:
        """Remove whole days from a day-partitioned table; other days stay.

        The day is bound as a value.  Deleting an absent day does nothing.
        """
        for day in days:
            check_day(day)
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({DAY} = :day)",
                args={"day": day},
            )

    def replace_days(
        self,
        batch: DataFrame,
        table: str,
        days: Iterable[str] | None,
        staging: str | None = None,
        already_staged: bool = False,
    ) -> list[str]:
        """Make ``batch`` the whole content of ``days`` in a day-partitioned table.

        1. The batch is written to a flat staging table first, which cuts its
           lineage and means the table is not touched if computing it fails.
           A batch that is itself a scan of a stored staging table
           (``already_staged``) is used as it is.
        2. The staged days are read with one small aggregate; a batch holding
           rows of any day outside ``days`` is refused before anything is
           replaced.  ``days=None`` replaces exactly the days the batch holds.
        3. The rows overwrite only the days they hold, in one job whose commit
           swaps each day's folder.  The rows are rebalanced by day: adaptive
           execution splits a day too large for one task and packs small days
           together, so each day gets few files and no task holds a hot day.
        4. Requested days without rows are then dropped, and so is the staging table that was made here.

        Returns the days that received rows.  This is not a transaction: a
        crash between steps 3 and 4 is repaired by running it again.
        """
        requested = None if days is None else sorted({check_day(d) for d in days})
        self._require_dynamic(table)
        target_cols = self.columns(table)
        if already_staged:
            staged = batch.select(*target_cols)
        else:
            staging = staging or f"stg_{table}_batch"
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(staging)}")
            batch.select(*target_cols).write.format("parquet").mode("errorifexists").saveAsTable(self.name(staging))
            staged = self.spark.table(self.name(staging)).select(*target_cols)
        present = sorted(
            (r[0] for r in staged.select(DAY).distinct().collect()), key=lambda d: (d is None, d)
        )
        if requested is not None:
            outside = [str(d) for d in present if d not in requested]
            if outside:
                raise ValueError(
                    f"batch for {requested[0]}..{requested[-1]} holds rows of other days: {outside[:5]}"
                )
        if present:
            staged.hint("rebalance", DAY).write.insertInto(self.name(table), overwrite=True)
        if requested is not None:
            self.delete_days(table, [d for d in requested if d not in set(present)])
        if not already_staged:
            self.drop(staging)
        return present

    def clear(self, *tables: str) -> None:
        """Empty tables and keep their schemas."""
        for t in tables:
            self.spark.sql(f"TRUNCATE TABLE {self.name(t)}")

    def run_sql(
        self, statements: Sequence[str], params: Mapping[str, object] | None = None
    ) -> DataFrame | None:
        """Run statements in order with this database as the current one.

        Values such as the run day are bound as named parameters (``:ds``), never
        pasted into the text.  Returns the last statement's result.
        """
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            result = None
            for statement in statements:
                used = {
                    k: v for k, v in (params or {}).items() if f":{k}" in statement
                }
                result = self.spark.sql(statement, args=used or None)
            return result
        finally:
            self.spark.catalog.setCurrentDatabase(previous)
