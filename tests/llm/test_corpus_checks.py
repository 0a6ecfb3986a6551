"""Manifests, whitening and URL filters, on small made-up rows and against plain versions of the same."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import merkle, queries, url_filter, whitening

DOCS = "doc_id long, lang string, n_chars long, text string, now long, digest string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v) -> str:
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def climb(nodes: list[str], node: int, fanout: int) -> tuple[str, list[str]]:
    """The root over some nodes, and the siblings on the way up from one of them."""
    siblings = []
    while len(nodes) > 1:
        start = node - node % fanout
        siblings.append("".join(n for i, n in enumerate(nodes[start : start + fanout], start) if i != node))
        nodes, node = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)], node // fanout
    return nodes[0], siblings


@pytest.mark.parametrize("fanout,chunk", [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, chunk):
    monkeypatch.setattr(merkle, "CHUNK_NODES", chunk)  # small chunks take several rounds
    rows = [(i, ("de", "en", None, "é")[min(i % 7, 3)], i % 5, "é" * (i % 3), i % 5 + (i % 4 == 0), "x") for i in range(75)]
    rows += [(100, "it", None, None, None, "x"), (101, "fr", 1, "", 1, "x"), (101, "fr", 1, "", 1, "x"), (None, "fr", 1, "a", 2, "x")]
    table = spark.createDataFrame(rows, DOCS)
    names = ["doc_id", "lang", "n_chars", "text"]
    found = merkle.check_rows(table, "doc_id", "lang", names, ["doc_id", "lang", "now", "text"], fanout).collect()
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append((sha(*map(value, row[:4])), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = [climb([leaf for leaf, _ in groups[g]], 0, fanout)[0] for g in order]
    want = []
    for n, group in enumerate(order):
        root, above = climb(subroots, n, fanout)
        for i, (leaf, row) in enumerate(groups[group]):
            own = climb([leaf for leaf, _ in groups[group]], i, fanout)[1]
            want.append((row[0], i, leaf, subroots[n], root, own + above, row[2] == row[4]))
    assert sorted(((r.key, r.place, r.digest, r.subroot, r.root, r.proof, r.verified) for r in found), key=str) == sorted(want, key=str)


def test_manifest_of_nothing_is_empty(spark):
    names = ["doc_id", "text"]
    assert merkle.check_rows(spark.createDataFrame([], DOCS), "doc_id", "lang", names, names).collect() == []


def test_a_leaf_without_a_claim_is_not_verified(spark):
    rows = [("en", i, sha(str(i)), None if i == 1 else sha(str(i))) for i in range(3)]
    leaves = spark.createDataFrame(rows, "group string, key long, digest string, claimed string")
    assert {r.key: r.folded_root == r.root for r in merkle.check_leaves(leaves).collect()} == {0: True, 1: False, 2: True}


@pytest.mark.parametrize("shape", ["full", "repeated", "flat"])
def test_components_equal_a_plain_decomposition(shape):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 12)) * np.linspace(9, 1, 12)
    if shape == "repeated":  # the greatest values occur twice, which one start can't find
        q, _ = np.linalg.qr(x)
        x = q * np.array([9, 9, 5, 5, *[1] * 8])
    if shape == "flat":  # two dimensions only
        x[:, 2:] = 0
    steps = []

    def product(w):
        steps.append(w)
        return float(np.square(x @ w).sum()), x.T @ (x @ w)

    values, components = whitening.leading_components(product, 12, float(np.square(x).sum()), 4)
    want = np.linalg.svd(x)[1][: len(values)]
    assert len(values) == (2 if shape == "flat" else 4) and np.allclose(values, want, rtol=1e-12)
    assert np.allclose(components @ components.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(x.T @ (x @ components.T), components.T * values**2, atol=1e-9)
    assert len(steps) <= 12


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [int(c) for c in rng.integers(-90, 90, 6) * [5, 4, 3, 2, 1, 1]]) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(90)]  # copies count once
    odd = [(500, None), (501, []), (502, [1, 2]), (503, [1, None, 3, 4, 5, 6])]
    table = spark.createDataFrame(rows + odd, "vec_id long, x array<long>")
    model = whitening.fit_whitening(table, 4)
    x = np.array(sorted({tuple(v) for _, v in rows}))
    centred = x - x.mean(axis=0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    assert model.n == len(x) and np.allclose(model.variances, variances[:4], rtol=1e-12)
    assert np.allclose(model.explained, variances[:4] / variances.sum()) and model.identity_error < 1e-12
    found = {r.vec_id: r for r in whitening.whitened(table, model).collect()}
    assert found.keys() == {i for i, _ in rows}
    for i, v in rows:
        assert np.allclose(found[i].whitened, (v - x.mean(axis=0)) @ model.components.T / np.sqrt(variances[:4]))
        assert found[i].deviation == sum((len(x) * c - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0), strict=True))


def test_too_few_vectors_have_no_components(spark):
    for rows in ([], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, None)]):
        table = spark.createDataFrame(rows, "vec_id long, x array<long>")
        model = whitening.fit_whitening(table, 4)
        assert len(model.variances) == 0
        assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whitened(table, model).collect())


RULES = {"org/": "allow", "a.org/x/": "block", "a.org/x/ok": "allow"}


def plain_rule(url: str | None) -> tuple[str, str, str | None]:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url, re.S).groups() if "://" in (url or "") else ("", "")
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = []
    for rule in RULES:
        site, _, start = rule.partition("/")
        if f".{host}".endswith(f".{site}") and path.startswith(f"/{start}"):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_urls_follow_the_longest_rule(spark):
    urls = [
        "http://A.org/x/1?q=/x/ok", "https://b.a.org/x/ok/2#x", "http://xa.org/x/1", "http://a.org", "http://a.org?x=/x/", "a.org/x/1",
        "//a.org/x/", "http://a.org/X/1", "x://y://a.org/x/", "http://É.org/é", "http://org/", "http://a.org:80/x/", "", None, "http:///x/", "http://a.org//x/",
    ]
    urls = [*urls, urls[0]]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("other"))
    found = {r.page_id: r for r in url_filter.judge_urls(table, RULES).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        assert (found[i].host, found[i].path, found[i].rule) == plain_rule(url), url
        if found[i].rule:
            assert found[i].verdict == RULES[found[i].rule]
    assert url_filter.judge_urls(table.limit(0), RULES).count() == 0
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.judge_urls(table, {"org/": "deny"})


def test_urls_without_a_rule_are_judged_by_their_template(spark):
    rules = {"shop.net/ads/1": "block", "shop.net/docs/1": "allow", "news.net/ads/": "block", "news.net/docs/": "allow"}
    urls = [f"http://shop.net/{part}/{i}" for part in ("ads", "docs") for i in range(100, 300)]
    urls += [f"http://news.net/{part}/title-{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for part in ("ads", "docs") for i in range(60)]
    urls += [f"http://new.net/{part}/7" for part in ("ads", "docs")]  # a host that no rule knows
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(table, rules).collect()
    assert {r.template for r in found if r.host == "shop.net"} == {"/ads/#", "/docs/#"}
    assert {r.template for r in found if r.host == "news.net"} == {"/ads/*", "/docs/*"}
    assert all(r.verdict == ("block" if "/ads/" in r.path else "allow") for r in found)


def test_similar_branches_are_merged(spark):
    rows = [("h", [part, "#"], 100, allowed, 100 - allowed) for part, allowed in (("a", 90), ("b", 91), ("c", 10), ("d", 12))]
    rows += [("h", ["e", "#"], 100, 0, 0), ("h", [f"rare{i}" for i in range(2)], 1, 0, 1), ("h", [], 3, 0, 3)]
    paths = spark.createDataFrame(rows, "site string, steps array<string>, pages long, allowed long, blocked long")
    found = {"/".join(r.steps): r.template for r in url_filter.path_templates(paths).collect()}
    assert found == {
        "a/#": "/(a|b)/#", "b/#": "/(a|b)/#", "c/#": "/(c|d)/#", "d/#": "/(c|d)/#", "e/#": "/e/#", "rare0/rare1": "/*/*", "": "",
    }


def test_stored_tables_give_the_stated_columns(spark, data_dir):
    folder = f"{data_dir.rstrip('/')}/odd"
    white = queries.whitened_embeddings(spark, folder)
    assert white.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double"),
    ]
    assert white.groupBy("vec_id").count().where("count % 4 != 0").count() == 0
    urls = queries.judged_urls(spark, folder)
    assert urls.count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert {r.verdict for r in urls.select("verdict").distinct().collect()} == {"allow", "block"}
