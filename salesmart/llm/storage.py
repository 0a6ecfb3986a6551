"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from salesmart.session import run_folder


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    The table cuts the lineage: later steps reread it instead of computing it
    again, also when an executor that held part of it is lost.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be none of the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_slices(batch: pa.RecordBatch, column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes of text each.

    A text longer than the limit makes a part of its own and stays whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if batch.num_rows > start:
        yield batch.slice(start)


def lean(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, after which the worker gives back the memory of those batches.

    Python workers stay for later tasks, and what an idle one keeps is missing in every later step.
    """

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


def text_by_text(work: Callable[[str | None], object], result: pa.DataType, limit: int = 1 << 20) -> Callable:
    """A function for ``arrow_udf`` that applies ``work`` to every text; the results have the Arrow type ``result``.

    About ``limit`` bytes of text are taken as Python strings at a time, since a batch of long texts would need several times its size.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            for part in text_slices(pa.record_batch([texts], ["text"]), 0, limit):
                yield pa.array([work(text) for text in part.column(0).to_pylist()], result)
            texts = part = None  # the next batch is read before these names are used again
        pa.default_memory_pool().release_unused()

    return run
