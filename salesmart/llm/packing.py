"""Packing documents into training sequences of fixed capacity, with little padding.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence with the least room that still holds it.  Which
sequence that is depends only on lengths, so the plan is made from the number
of pieces of each length (``capacity`` numbers at most) and is the same as if
all pieces had been placed one by one.  A segment tree over the remaining
capacities finds the tightest open sequences in logarithmic time.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.storage import lean, stored, text_slices
from salesmart.llm.tokens import append_id, encoder

SLICE = 1 << 20  # bytes of text encoded at once; words and ids take many times as much memory
PIECES = "doc_id long, piece int, start long, length long, ids binary"


class OpenSequences:
    """Runs of open sequences by remaining capacity, with a segment tree to find the tightest."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, is_open: bool) -> None:
        node = room + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences numbered from ``first`` have ``room`` left."""
        if room and n:
            self._runs.setdefault(room, []).append((first, n))
            self._mark(room, True)

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open sequence that holds ``length``."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: what follows is right of its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._open[2 * node])
        return node - self._leaves

    def take(self, room: int) -> tuple[int, int]:
        run = self._runs[room].pop()
        if not self._runs[room]:
            self._mark(room, False)
        return run


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, by best-fit decreasing.

    Each row ``(length, from_rank, to_rank, sequence, per, offset)`` says that
    the pieces of that length ranked ``from_rank`` to ``to_rank - 1`` lie ``per`` to
    a sequence, in sequences numbered from ``sequence``, from ``offset`` on.
    """
    placed, opened, sequences = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room = capacity
                first, n = opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = sequences.take(room)
            per = room // length  # the sequence just used stays the tightest until it is full
            full = min(n, left // per)
            for base, bins, each in ((first, full, per), (first + full, 1, left % per)):
                if bins and each and (base < first + n):
                    placed.append((length, rank, rank + bins * each, base, each, capacity - room))
                    sequences.add(room - each * length, base, bins)
                    rank, left = rank + bins * each, left - bins * each
                    first, n = first + bins, n - bins
            sequences.add(room, first, n)
    return placed


def pack(pieces: DataFrame, capacity: int, length: str = "length", key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as best-fit decreasing needs.

    Lengths lie between 1 and ``capacity``; a piece with a null or other length
    raises an error, since no sequence holds it.  ``key`` names columns that tell pieces
    apart; pieces equal in all of them are placed one by one in any order.
    All columns stay; ``sequence_id`` and ``offset`` replace columns so named.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a common length is ranked in as many parts
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    pieces = stored(
        pieces.select(*kept, F.pmod(F.xxhash64(*key), F.lit(salts)).alias("_salt"), F.col(length).alias("_length")), "pieces"
    )
    parts = pieces.groupBy("_length", "_salt").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in parts.groupBy("_length").agg(F.sum("_n")).collect()}  # a row for each length
    if wrong := [n for n in counts if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"pieces of length {wrong[0]} do not fit a capacity of {capacity}")
    plan = spark.createDataFrame(
        plan_best_fit(counts, capacity), "_length long, _from long, _to long, _sequence long, _per long, _offset long"
    )
    earlier = Window.partitionBy("_length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_length", "_salt", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_length", "_salt").orderBy(*key)
    ranked = (
        pieces.withColumn("_row", F.row_number().over(within))
        .join(parts, ["_length", "_salt"])
        .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
    )
    place = F.col("_rank") - F.col("_from")
    # The plan's size depends on the capacity alone.
    return ranked.join(
        F.broadcast(plan.withColumnRenamed("_length", "_fits")),
        (F.col("_length") == F.col("_fits")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).select(
        *kept,
        (F.col("_sequence") + F.floor(place / F.col("_per"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_per") * F.col("_length")).alias("offset"),
    )


def cut(ids: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Texts' ids cut into pieces: text, number, start in the text and length of each.

    All pieces but a text's first are full.
    """
    pieces = -(-counts // capacity)
    text = np.repeat(np.arange(counts.size), pieces)
    number = np.arange(text.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    head = counts - (pieces - 1) * capacity
    start = np.where(number == 0, 0, head[text] + (number - 1) * capacity)
    return text, number, start, np.where(number == 0, head[text], capacity)


def token_pieces(
    documents: DataFrame, capacity: int, vocabulary: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned integers of 16 bits, or 32 for a vocabulary of more than 65,536
    entries; ``wide_ids`` makes them 32).  Null texts are empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE):
                known = encoder(vocabulary)
                ids, counts = append_id(*known.encode(part.column(1)), end_id)
                ids = ids.astype("<u2" if max(known.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
                owner, number, start, length = cut(ids, counts, capacity)
                offsets = pa.array(np.concatenate([[0], np.cumsum(length) * ids.itemsize]).astype(np.int32)).buffers()[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(owner)),
                        pa.array(number.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.Array.from_buffers(pa.binary(), owner.size, [None, offsets, pa.py_buffer(ids)]),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(lean(encode), PIECES)


def _wide(ids: pa.Array, length: pa.Array) -> pa.Array:
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    data = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    if data.size == 4 * (pc.sum(length).as_py() or 0):
        return ids
    offsets = pa.py_buffer((offsets - offsets[0]) * np.int32(2))
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, pa.py_buffer(data.view("<u2").astype("<u4"))])


@F.arrow_udf(T.BinaryType())
def wide_ids(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Ids of 16 or 32 bits each, ``length`` in a row, as little-endian unsigned 32-bit integers."""
    yield from lean(lambda batches: (_wide(*batch) for batch in batches))(columns)
