"""Operators on sources, embeddings and crawl captures, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import components, mixing, revisits, topk, vector_dedup
from salesmart.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, label int"


def vectors(spark):
    """Random vectors, near and exact copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, (np.array(rows[i % 5][1]) + 0.04 * rng.standard_normal(16)).tolist(), 0) for i in range(60)]
    rows += [(300 + i, rows[4][1], 0) for i in range(5)]
    nan = float("nan")
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [nan] * 16, 0), (403, [None] * 16, 0), (404, rows[4][1], None), (405, [], 0)]
    return spark.createDataFrame(rows, VECTORS)


def usable(rows):
    return [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]


@pytest.mark.parametrize("bucket_rows", [2_000, 10])
def test_vector_links_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", bucket_rows)  # small buckets are compared in blocks
    table = vectors(spark)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    rows = [r for r in usable(table.collect()) if r.label is not None and any(r.embedding)]
    v = np.array([r.embedding for r in rows], float)
    v /= np.linalg.norm(v, axis=1)[:, None]
    label = np.array([r.label for r in rows])
    near = (v @ v.T >= 0.98) & (label[:, None] == label)
    ids = np.array([r.vec_id for r in rows])
    root = ids.copy()
    for _ in ids:
        root = np.array([root[n].min() for n in near])
    assert {r: (found[r].n_links, found[r].component_id) for r in ids.tolist()} == {
        i: (n, c) for i, n, c in zip(ids.tolist(), (near.sum(axis=1) - 1).tolist(), root.tolist(), strict=True)
    }
    assert len(found) == table.count() and all(found[i].n_links == 0 and found[i].kept for i in range(400, 406))
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_near_copies_are_compared_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(vector_dedup, "PAIRS", 1_000)
    v = 1 + 0.1 * np.random.default_rng(3).standard_normal((300, 16))
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    code, factor, _ = vector_dedup.encode(unit, 16, 4)
    parts = list(vector_dedup.linked(v, code, factor, 0.98))
    assert max(len(a) for a, _ in parts) <= 1_000
    pairs = [(i, j) for a, b in parts for i, j in zip(a.tolist(), b.tolist(), strict=True)]
    assert sorted(pairs) == list(zip(*(x.tolist() for x in np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))), strict=True))


@pytest.mark.parametrize("shard_rows", [4_000, 40])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    table = vectors(spark)
    whole = table.select("vec_id", topk.quantised(F.col("embedding")).alias("v"))
    found: dict[int, list] = {}
    for r in topk.top_k(whole, whole.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in usable(table.collect())}
    want = {
        q: [(s, i) for s, i in sorted(((int(rows[q] @ v), i) for i, v in rows.items() if i != q), key=lambda x: (-x[0], x[1]))[:5]]
        for q in rows if q % 50 == 0
    }
    assert found == want
    assert topk.top_k(whole.limit(0), whole.limit(0), 5).count() == 0


def test_top_k_lists_each_id_once(spark):
    rows = [(i, [i, 1]) for i in range(1, 9)] + [(8, [8, 1]), (7, [3, 1]), (5, [5, 1]), (50, [1, 0]), (50, [1, 0]), (50, [0, 1])]
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = topk.top_k(table, table.where("vec_id = 50"), 3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 8, 8), (2, 7, 7), (3, 6, 6)]


def test_longer_codes_for_more_vectors():
    assert [vector_dedup.bits_for(n) for n in (0, 60_000, 1 << 20, 1 << 40)] == [16, 16, 20, 30]
    assert vector_dedup.tables_for(0.98, 20) > vector_dedup.tables_for(0.98, 16)


@pytest.mark.parametrize("hub_share", [1_000, 5, 1])
def test_components_of_a_path_a_star_and_a_loop(spark, monkeypatch, hub_share):
    monkeypatch.setattr(components, "HUB_SHARE", hub_share)  # all nodes, the centre of the star, or none are hubs
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(50, 60)] + [(7, 7), (None, 3), (70, 71), (71, 70)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 50 for i in [*range(50, 60), 100]}, 70: 70, 71: 70}


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    sizes = [("a", 3000), ("b", 300), ("c", 2000), (None, 900), ("é", 40)]
    rows = [(s, "w " * int(n)) for s, k in sizes for n in rng.integers(0, 9, k)] + [("a", None), ("empty", "")]
    table = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    weights = mixing.ranked_weights(table)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5.0, "b": 2.0, "c": 1.0, "empty": 5.0, "é": 2.0, None: 1.0}
    found = mixing.mix(table, weights).toPandas()
    by = found.assign(taken=found["size"] * found["copies"], source=found["source"].fillna("-")).groupby("source")
    target, size, taken = by["target"].first(), by["source_size"].first(), by["taken"].sum()
    assert abs(target.sum() - found["size"].sum()) < 1e-6 and (target <= 3 * size + 1e-6).all()
    capped = target > 3 * size - 1e-6
    per_weight = (target / np.array([1.0 if s == "-" else {"a": 5, "b": 2, "c": 1, "empty": 5, "é": 2}[s] for s in target.index]))[~capped]
    assert per_weight.max() - per_weight.min() < 1e-6 and capped["b"] and capped["é"]
    assert ((taken - target).abs() <= 8).all() and found["copies"].max() <= 3
    assert mixing.mixed(table, weights).count() == found["copies"].sum()
    assert mixing.mix(table.limit(0), mixing.ranked_weights(table.limit(0))).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hour):
        return dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)

    # Made-up captures of a crawl.
    rows = [
        (1, "http://www.Example.org/a?utm_source=x", at(0), False, "d1", {"ETag": '"1"', "Content-Length": "9"}),
        (2, "https://example.org/a/", at(30), False, "d2", {"ETag": '"2"', "X": "old"}),
        (3, "https://example.org/a#top", at(1), True, None, {"etag": 'W/"1"', "Content-Length": "0", "Date": "now"}),
        (4, "https://example.org/a", at(31), True, None, {"ETag": '"2"', "x": "new"}),
        (5, "https://example.org/a", at(99), True, None, {"ETag": '"1"'}),
        (6, "https://example.org/a", at(0), True, "d1", None),
        (7, "https://example.org/b", at(5), True, "d1", {}),
        (8, None, at(5), True, "d1", None),
        (9, "https://example.org/a", None, True, "d1", None),
        (10, "https://example.org/a", at(50), True, None, {}),
    ]
    schema = "capture_id long, url string, fetched_at timestamp, is_revisit boolean, digest string, headers map<string,string>"
    table = spark.createDataFrame(rows, schema).withColumn("status", F.lit(304))
    found = {r.capture_id: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r.response_id, r.status) for i, r in found.items()} == {
        3: (1, "resolved"), 4: (2, "resolved"), 5: (2, "changed"), 6: (None, "missing"), 7: (None, "missing"),
        8: (None, "missing"), 9: (None, "missing"), 10: (2, "changed"),
    }
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "9", "date": "now"}
    assert found[4].headers == {"etag": '"2"', "x": "new"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0
