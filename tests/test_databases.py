"""Appends to a database and reads from it, with an SQLite file as the database and made-up rows."""

from __future__ import annotations

import functools
import sqlite3

import pytest
from pyspark.sql import types as T

from salesmart.sources import databases

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


@pytest.fixture
def connect(tmp_path):
    path = str(tmp_path / "shop.db")
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE log (name TEXT, id BIGINT)")
        db.execute("INSERT INTO log VALUES ('there before', 5)")
    return functools.partial(sqlite3.connect, path, timeout=60)


def test_every_row_is_appended_once_by_few_tasks(spark, connect):
    rows = [(i if i % 50 else None, None if i % 7 == 0 else f"n{i % 40}é") for i in range(2500)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(20)
    assert databases.append_rows(df, connect, "log", tasks=3, commit_every=100) == 2500
    found = databases.read_table(spark, connect, "log", SCHEMA, "id", ranges=4)
    assert found.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*rows, (5, "there before")], key=str)
    assert databases.append_rows(df.limit(0), connect, "log") == 0
    parts = connect().execute("SELECT count(*) FROM append_log WHERE rows_done > 0").fetchone()[0]
    assert parts <= 3


def test_a_repeated_task_goes_on_where_it_stopped(connect):
    connect().execute("CREATE TABLE done (run_id TEXT, part INT, rows_done BIGINT, PRIMARY KEY (run_id, part))")
    rows = [(i, "x") for i in range(25)]

    def broken():
        yield from rows[:17]
        raise OSError("executor lost")

    def append(source):
        return databases.append_part(connect, "log", ["id", "name"], source, "run", 0, 10, "?", "done")

    with pytest.raises(OSError, match="executor lost"):
        append(broken())
    assert connect().execute("SELECT count(*) FROM log").fetchone()[0] == 11  # one commit of 10, and the row from before
    assert append(iter(rows)) == 25 and append(iter(rows)) == 25
    assert sorted(r[0] for r in connect().execute("SELECT id FROM log WHERE name = 'x'")) == list(range(25))


def test_of_two_attempts_only_one_goes_on(connect):
    connect().execute("CREATE TABLE done (run_id TEXT, part INT, rows_done BIGINT, PRIMARY KEY (run_id, part))")

    def append(source):
        return databases.append_part(connect, "log", ["id", "name"], source, "run", 0, 2, "?", "done")

    def overtaken():
        yield from [(1, "x"), (2, "x"), (3, "x")]
        append(iter([(i, "x") for i in range(1, 6)]))  # the other attempt ends first
        yield 4, "x"

    with pytest.raises(RuntimeError, match="another task"):
        append(overtaken())
    assert sorted(r[0] for r in connect().execute("SELECT id FROM log WHERE name = 'x'")) == [1, 2, 3, 4, 5]


def test_an_empty_table_reads_as_no_rows(spark, connect):
    connect().execute("CREATE TABLE new_log (id BIGINT, name TEXT)")
    assert databases.read_table(spark, connect, "new_log", SCHEMA, "id").collect() == []
