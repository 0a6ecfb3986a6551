"""Token files: documents' token ids in compact blocks, in ascending order of document id.

A token file is a Parquet dataset with one row per block of whole documents,
so any file system that Spark writes to can hold it and each task's files
appear only when the task has ended well.  A block's ids are ranked by how
often they occur in it and written as byte-aligned variable-length integers:
rank 0 to 255 takes one byte, up to 65,535 two, and so on.  The lengths stand
apart from the data, four to a control byte, so that reading is a numpy table
lookup instead of a loop.

Columns of a block:

* ``shard``, ``block``: shards follow the document ids, blocks follow the shard;
* ``first``: ids in the shard before this block;  ``n_tokens``: ids in the block;
* ``doc_ids``, ``doc_tokens``: its documents and how many ids each has;
* ``dictionary``: the id of each rank, as little-endian unsigned 32-bit integers;
* ``control``, ``data``: lengths and bytes of the ranks.

Null texts count as empty and hold only the end id.  Rows with a null document
id come first.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import lean, text_slices
from salesmart.llm.tokens import append_id, encoder

BLOCK_TOKENS = 2_000_000
BLOCKS = (
    "shard int, block int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "dictionary binary, control binary, data binary"
)
_BLOCK_ARROW = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [(c, pa.binary()) for c in ("dictionary", "control", "data")]
)

# For each control byte, the bytes taken by its four values.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The dictionary, control bytes and data bytes of some ids."""
    counts = np.bincount(ids)
    dictionary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(counts.size, "<u4")
    rank_of[dictionary] = np.arange(dictionary.size)
    ranks = np.zeros(-(-ids.size // 4) * 4, "<u4")
    ranks[: ids.size] = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = extra.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    data = ranks.view(np.uint8).reshape(-1, 4)[used]
    return dictionary.astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(dictionary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.frombuffer(data, np.uint8)
    ranks = raw[starts].astype("<u4")
    for byte in range(1, 4):
        wide = np.flatnonzero(lengths > byte)
        ranks[wide] |= raw[starts[wide] + byte].astype("<u4") << np.uint32(8 * byte)
    return np.frombuffer(dictionary, "<u4")[ranks]


def _block_writer(vocabulary: str, end_id: int, block_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        block = first = held = 0
        docs: list[pa.Array] = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            row = [[shard], [block], [first], [held], [pa.concat_arrays(docs)], [np.concatenate(counts)]]
            row += [[part] for part in encode_ids(np.concatenate(ids))]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, f.type) for v, f in zip(row, _BLOCK_ARROW, strict=True)], schema=_BLOCK_ARROW
            )

        for batch in batches:
            for part in text_slices(batch, 1):
                found, n = append_id(*encoder(vocabulary).encode(part.column(1)), end_id)
                docs.append(part.column(0))
                counts.append(n)
                ids.append(found)
                held += found.size
                if held >= block_tokens:
                    yield close()
                    block, first, held = block + 1, first + held, 0
                    docs, counts, ids = [], [], []
        if docs:
            yield close()

    return write


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every text and write the ids to ``path``, each document followed by ``end_id``."""
    (
        documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lean(_block_writer(vocabulary, end_id, block_tokens)), BLOCKS)
        .write.parquet(path)
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            n = row["n_tokens"].as_py()
            ids = decode_ids(*(row[c].as_py() for c in ("dictionary", "control", "data")), n)
            counts = row["doc_tokens"].values.to_numpy()
            ends = np.cumsum(counts)
            offsets = pa.array(np.concatenate([[0], ends * 4]).astype(np.int32)).buffers()[1]
            yield pa.RecordBatch.from_arrays(
                [
                    row["doc_ids"].values,
                    pa.array(np.full(counts.size, row["shard"].as_py(), np.int32)),
                    pa.array(ends - counts + row["first"].as_py()),
                    pa.array(counts),
                    pa.Array.from_buffers(pa.binary(), counts.size, [None, offsets, pa.py_buffer(ids)]),
                ],
                names=["doc_id", "shard", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        blocks.groupBy("shard")  # one row for each task that wrote
        .agg(F.sum("n_tokens").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    )
    docs = blocks.mapInArrow(lean(_read_blocks), "doc_id long, shard int, start long, n_tokens long, ids binary")
    # Broadcast, so that the ids needn't be shuffled to meet one number for each task that wrote.
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )
