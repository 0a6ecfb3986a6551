"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; near copies differ in few of them.  Fingerprints
that differ in at most ``distance`` bits are found without comparing all pairs:
the 64 bits are cut into segments, and if two fingerprints are close, they are
at least as close in some segment as an even share of the distance.  So each fingerprint
looks up the small Hamming balls around its segments in a table of the
others' segments, and each match is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import stored, text_by_text

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is 1 if it
    is set in more than half of the shingles' XXH64 values.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    starts = [0, *accumulate([len(w) + 1 for w in words])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s : e - 1], 42) for s, e in zip(starts, starts[shingle:], strict=False)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        part = np.array(hashes[i : i + 65536], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    simhash = F.arrow_udf("long")(text_by_text(lambda text: _signed(fingerprint(text, shingle)), pa.int64()))
    return documents.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def balls(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """First bit, end and search radius of each segment to look up.

    Of fingerprints within ``distance`` bits, one of the first ``distance % segments + 1``
    segments differs in at most ``distance // segments`` bits, or a later one in one bit less.
    """
    share, rest = divmod(distance, segments)
    bounds = [BITS * i // segments for i in range(segments + 1)]
    radii = [share if i <= rest else share - 1 for i in range(segments)]
    return [(low, high, r) for low, high, r in zip(bounds, bounds[1:], radii, strict=False) if r >= 0]


def segments_for(n: int, distance: int) -> int:
    """The number of segments with the least work for ``n`` fingerprints: look-ups and the matches they bring."""

    def work(segments: int) -> float:
        return sum(
            sum(comb(high - low, k) for k in range(radius + 1)) * (1 + n / 2 ** (high - low))
            for low, high, radius in balls(distance, segments)
        )

    return min(range(2, 9), key=work)


def close_pairs(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct longs in ``prints.fingerprint`` that differ in 1 to ``distance`` bits.

    The result is exact for every number of segments.  A pair may come more than once.
    """
    masks, probes = [], []
    for i, (low, high, radius) in enumerate(balls(distance, segments)):
        mask = F.lit(_signed((1 << high) - (1 << low))).alias("mask")
        masks.append(F.struct(F.lit(i).alias("segment"), mask))
        for flips in range(radius + 1):
            for bits in combinations(range(low, high), flips):
                flip = F.lit(_signed(sum(1 << bit for bit in bits))).alias("flip")
                probes.append(F.struct(F.lit(i).alias("segment"), mask, flip))
    table = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*masks)).alias("s")).select(
        "b", "s.segment", F.col("b").bitwiseAND(F.col("s.mask")).alias("key")
    )
    wanted = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*probes)).alias("s")).select(
        "a", "s.segment", F.col("a").bitwiseXOR(F.col("s.flip")).bitwiseAND(F.col("s.mask")).alias("key")
    )
    # Both sides have many rows for each fingerprint, far more than Spark expects; broadcast, they would fill the driver.
    return (
        wanted.join(table.hint("merge"), ["segment", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )


def near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; a component is named for the smallest document id that links lead to.
    Equal fingerprints are compared once, so large groups of copies cost no pairs.
    Texts that are null or have no words have fingerprint 0 and are linked like
    any other.  Rows with a null id belong to no component and link nothing.  A
    repeated id gets a row for each of its rows, placed by that row's text.
    """
    prints = stored(fingerprints(documents, shingle, doc_id, text), "fingerprints")
    groups = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    groups = stored(groups, "fingerprint_groups")
    pairs = close_pairs(groups, distance, segments_for(groups.count(), distance))
    head_a = groups.select(F.col("fingerprint").alias("a"), F.col("head").alias("head_a"))
    head_b = groups.select(F.col("fingerprint").alias("b"), F.col("head").alias("head_b"))
    links = pairs.join(head_a, "a").join(head_b, "b").select("head_a", "head_b")
    found = connected_components(links)
    classes = groups.join(found, groups["head"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "head").alias("component_id")
    )
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(
    documents: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with one document of each group of near duplicates: that of the smallest id.

    Rows with a null id stay.  Of rows that repeat an id, one stays.
    """
    found = near_duplicates(documents, shingle, distance, doc_id, text).where("doc_id is not null")
    ids = stored(found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id")), "groups")
    dropped = stored(ids.where("component_id != doc_id").select(F.col("doc_id").alias("_dropped")), "dropped")
    kept = documents.join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti")
    if ids.where("rows > 1").isEmpty():
        return kept
    return kept.where(F.col(doc_id).isNull()).union(kept.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id]))
