"""Relational databases through Python's database interface: appends with commits in between, and reads by id range.

Spark's own JDBC writer commits once for each task.  Rows that must be committed every so many, by few
connections, are written here instead.  ``connect`` is a function without arguments that opens a connection; it is
called in the tasks, so the rows never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import fresh_name, run_folder

Connect = Callable[[], Any]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def append_part(
    connect: Connect, table: str, columns: list[str], rows: Iterator[tuple], run: str, part: int, commit_every: int, mark: str, log: str
) -> int:
    """Append one part of a run's rows, after those that ``log`` says are there; returns how many the part has."""
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([mark] * len(columns))})"
    this = f"run_id = {mark} AND part = {mark}"
    with closing(connect()) as db:
        cursor = db.cursor()
        cursor.execute(f"SELECT rows_done FROM {log} WHERE {this}", (run, part))
        found = cursor.fetchone()
        if found is None:
            cursor.execute(f"INSERT INTO {log} (run_id, part, rows_done) VALUES ({mark}, {mark}, 0)", (run, part))
        db.commit()
        done = found[0] if found else 0
        rows = islice(rows, done, None)
        while chunk := list(islice(rows, commit_every)):
            cursor.execute(f"UPDATE {log} SET rows_done = {mark} WHERE {this} AND rows_done = {mark}", (done + len(chunk), run, part, done))
            if cursor.rowcount != 1:
                db.rollback()
                raise RuntimeError(f"another task is appending part {part} of {table}")
            cursor.executemany(insert, chunk)
            db.commit()
            done += len(chunk)
    return done


def append_rows(
    df: DataFrame, connect: Connect, table: str, tasks: int = 8, commit_every: int = 1000, mark: str = "?", log: str = "append_log"
) -> int:
    """Append ``df`` to a database table over ``tasks`` connections, each committing every ``commit_every`` rows.

    The rows are computed once, into the shared folder.  Together with its rows, each commit notes in the table ``log`` how
    far its part has come.  A task that is run again goes on from there, so every row is appended once, also
    when executors are lost; of two attempts at the same time only one can go on.  Rows that the table holds already
    stay as they are, and a second call appends the rows again.  ``mark`` is how the database writes
    a parameter.  Returns the number of rows appended.
    """
    spark, run, columns = df.sparkSession, fresh_name("append"), df.columns
    staged = run_folder(spark, "append")
    df.write.parquet(staged)
    with closing(connect()) as db:
        db.cursor().execute(f"CREATE TABLE IF NOT EXISTS {log} (run_id VARCHAR(64), part INT, rows_done BIGINT, PRIMARY KEY (run_id, part))")
        db.commit()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        done = append_part(connect, table, columns, _records(batches), run, part, commit_every, mark, log)
        yield pa.RecordBatch.from_arrays([pa.array([done])], names=["done"])

    # Files are read in the same order whenever a part is read again.
    rows = spark.read.schema(df.schema).parquet(staged).coalesce(tasks)
    return rows.mapInArrow(write, "done long").agg(F.coalesce(F.sum("done"), F.lit(0))).first()[0]


def read_table(
    spark: SparkSession, connect: Connect, table: str, schema: T.StructType, id_column: str, ranges: int = 8, mark: str = "?"
) -> DataFrame:
    """All rows of a database table, read by ``ranges`` tasks that each take a range of ``id_column``.

    Rows without an id are read with the first range.  Values are cast to ``schema``.
    """
    with closing(connect()) as db:
        cursor = db.cursor()
        cursor.execute(f"SELECT min({id_column}), max({id_column}) FROM {table}")
        least, most = (int(v or 0) for v in cursor.fetchone())
    width = (most - least) // ranges + 1
    columns = schema.fieldNames()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in (start for batch in batches for start in batch.column(0).to_pylist()):
            with closing(connect()) as db:
                cursor = db.cursor()
                missing = f" OR {id_column} IS NULL" if first == least else ""
                within = f"{id_column} >= {mark} AND {id_column} < {mark}{missing}"
                cursor.execute(f"SELECT {', '.join(columns)} FROM {table} WHERE {within}", (first, first + width))
                while rows := cursor.fetchmany(10_000):
                    texts = [pa.array([None if v is None else str(v) for v in column]) for column in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays([t.cast(pa.string()) for t in texts], names=columns)

    starts = spark.range(least, least + ranges * width, width, ranges)
    found = starts.mapInArrow(read, ", ".join(f"{c} string" for c in columns))
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
