"""Near-duplicate embeddings by randomised-rotation binary codes.

A random rotation spreads a vector's direction evenly over its components, so
their signs alone describe it well.  The signs are kept as a code, with the inner product
of code and vector as a correction factor; together they give an unbiased estimate of the inner
product with any other vector, and a bound on its error.  Only pairs whose estimate
could reach the threshold are computed in full.

Pairs to look at come from the codes too: vectors that share all bits of a part of
their codes meet in a bucket.  ``tables`` such parts are used, so many that
a pair at the threshold misses all of them with a probability of 1 in 100,000.
The buckets are first filled with ids alone, and a vector is sent only to those where
it meets another.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import stored

LEAST_BITS, MOST_BITS = 16, 30  # of each part of a code that vectors must share to be compared
MISSED = 1e-5
CERTAINTY = 6.0  # standard deviations between an estimate and its bounds
BUCKET_ROWS = 2_000  # larger buckets are compared in blocks
PAIRS = 1 << 18  # compared at once, so that a block of near copies needs no more memory than any other
CODES = "label int, vec_id long, mark long, copies long, v {}, code binary, factor double, keys array<int>"


def bits_for(n: int) -> int:
    """How many bits keep buckets small among ``n`` vectors: about as many as it takes to number them."""
    return min(max(ceil(log2(n or 1)), LEAST_BITS), MOST_BITS)


def tables_for(cosine: float, bits: int) -> int:
    """How many parts of ``bits`` signs find all but ``MISSED`` of the pairs at ``cosine``."""
    same = (1 - acos(cosine) / pi) ** bits
    return ceil(log(MISSED) / log(1 - same))


@functools.lru_cache(maxsize=8)
def rotation(width: int, number: int) -> np.ndarray:
    """A random rotation, the same on every worker."""
    q, r = np.linalg.qr(np.random.default_rng([width, number]).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


@functools.lru_cache(maxsize=8)
def rotations(width: int, signs: int) -> np.ndarray:
    return np.concatenate([rotation(width, i) for i in range(-(-signs // width))])[: max(signs, width)]


def scaled(v: np.ndarray) -> np.ndarray:
    """Vectors as doubles with a largest component of 1, so that no square overflows."""
    v = v.astype(float)
    return v / np.abs(v).max(axis=1)[:, None]


def encode(vectors: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, correction factors, and the tables' keys of some unit vectors."""
    width = vectors.shape[1]
    turned = vectors @ rotations(width, bits * tables).T
    factor = np.abs(turned[:, :width]).sum(axis=1) / np.sqrt(width)
    signs = turned > 0
    keys = signs[:, : bits * tables].reshape(-1, tables, bits) @ (1 << np.arange(bits))
    return np.packbits(signs[:, :width], axis=1), factor, keys


def linked(v: np.ndarray, code: np.ndarray, factor: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, the smaller first, whose cosine is at least ``cosine``; about ``PAIRS`` are looked at in turn."""
    width, norm = v.shape[1], np.linalg.norm(v, axis=1)
    turned = (v / norm[:, None] @ rotation(width, 0).T).T
    signs = (np.unpackbits(code, axis=1)[:, :width] * 2.0 - 1) / np.sqrt(width)
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / max(width - 1, 1)) / factor * np.sqrt(1 - cosine**2)
    least = (cosine - 1e-9 - CERTAINTY * spread) * factor
    step = max(PAIRS // len(v), 1)
    for start in range(0, len(v), step):
        rows = slice(start, start + step)
        a, b = np.nonzero(np.triu(signs[rows] @ turned[:, start:] >= least[rows, None], 1))
        a, b = a + start, b + start
        exact = np.einsum("ij,ij->i", v[a], v[b]) / (norm[a] * norm[b])
        yield a[exact >= cosine], b[exact >= cosine]


def _compare(bucket: pd.DataFrame, cosine: float) -> pd.DataFrame | None:
    """Links of each vector within a bucket, and the smallest id they lead to there."""
    v, keys = scaled(np.stack(bucket["v"])), np.stack(bucket["keys"])
    code = np.stack([np.frombuffer(c, np.uint8) for c in bucket["code"]])
    part, table = bucket["own"].to_numpy(), bucket["table"].iloc[0]
    ids, copies = bucket["vec_id"].to_numpy(), bucket["copies"].to_numpy()
    links, found = np.zeros(len(ids), np.int64), []
    for a, b in linked(v, code, bucket["factor"].to_numpy(), cosine):
        # A pair counts in the first table that both share, and in one block of it.
        once = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        if bucket["low"].iloc[0] != bucket["high"].iloc[0]:
            once &= part[a] != part[b]
        a, b = a[once], b[once]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found.append((a.astype(np.int32), b.astype(np.int32)))
    if not links.any():
        return None
    a, b = (np.concatenate(ends) for ends in zip(*found, strict=True))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
    return pd.DataFrame({"vec_id": ids, "links": links, "root": root})[links > 0]


def _bucket_reader(cosine: float):
    keys = ["label", "width", "table", "key", "low", "high"]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Buckets lie one after another; the last of a batch may go on in the next."""
        rest = None
        for part in parts:
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            new = (part[keys] != part[keys].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            found = [_compare(part.iloc[s:e], cosine) for s, e in zip(starts, starts[1:], strict=False) if e - s > 1]
            rest = part.iloc[starts[-1] :] if len(starts) else None
            yield from [f for f in found if f is not None]
        if rest is not None and len(rest) > 1 and (found := _compare(rest, cosine)) is not None:
            yield found

    return read


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors are linked if their labels are equal and not null and their cosine is at least
    ``cosine``.  Components are named for their smallest id, and that vector is kept.  Equal
    vectors are compared once.  Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.  An id that names
    several vectors joins what they link with.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("int").alias("label"), F.col(vector).alias("v"))
    joins = rows.where(usable(F.col("v")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    groups = stored(joins.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    bits = bits_for(groups.count())
    tables = tables_for(cosine, bits)

    def to_codes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, same in part.groupby(part["v"].map(len)):
                v = scaled(np.stack(same["v"]))
                code, factor, keys = encode(v / np.linalg.norm(v, axis=1)[:, None], bits, tables)
                yield same.assign(code=[c.tobytes() for c in code], factor=factor, keys=list(keys.astype(np.int32)))

    uncoded = groups.selectExpr("label", "first as vec_id", "xxhash64(v) as mark", "copies", "v")
    codes = stored(uncoded.mapInPandas(to_codes, CODES.format(groups.schema["v"].dataType.simpleString())), "vector_codes")
    node, bucket = ["label", "vec_id", "mark"], ["label", "width", "table", "key"]
    entries = codes.select(*node, F.size("v").alias("width"), F.posexplode("keys").alias("table", "key"))
    shared = stored(entries.groupBy(*bucket).count().where("count > 1"), "shared_buckets")
    dealt = (
        entries.join(shared.hint("merge"), bucket)  # a vector has dozens of entries, more than Spark expects
        .withColumn("blocks", F.ceil(F.col("count") / BUCKET_ROWS).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("count", "blocks", "other")
        .join(codes, node)
    )
    place = [*bucket, "low", "high"]
    matches = stored(
        dealt.repartition(*place).sortWithinPartitions(*place).mapInPandas(_bucket_reader(cosine), "vec_id long, links long, root long"),
        "vector_links",
    )
    links = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("vec_id", "root"))
    found = (
        groups.join(links, groups["first"] == links["vec_id"], "left")
        .join(components, groups["first"] == components["node"], "left")
        .select(
            "label",
            "v",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    return rows.join(found, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
