"""The corpus pipeline, stage by stage and as a whole, on small made-up documents with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm.storage import corpus_table
from salesmart.session import run_folder

TOXIC = "you are a worthless idiot and a stupid fool"
TEXTS = [f"Note {i}: the {('cat', 'dog', 'bird')[i % 3]} number {i * 7919} went to town {i * 31} and came back at {i}" for i in range(60)]


@pytest.fixture(scope="module")
def corpus(spark) -> str:
    folder = run_folder(spark, "corpus")
    rows = [(i, f"{t}. {TOXIC}" if i % 4 == 0 else t) for i, t in enumerate(TEXTS)]
    rows += [(100, None), (101, ""), (102, TEXTS[1]), (103, TEXTS[1]), (104, "Write to ann@mail.example.org " + "long " * 5000)]
    documents = [(i, t, "en", "ab"[i % 2] if i % 5 else None, None if t is None else len(t)) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_its_promise(spark, corpus):
    docs = corpus_table(spark, corpus, "documents")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near_duplicates", "personal_values", "source_mix", "packing"]
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        results[name] = docs
        if name != "packing":
            assert docs.dtypes == before.dtypes
    kept = {r.doc_id: r for r in results["toxicity"].collect()}
    assert not [i for i in kept if i < 60 and i % 4 == 0] and len(kept) == 45 + 5
    alone = {r.doc_id for r in results["near_duplicates"].collect()}
    assert 1 in alone and not alone & {102, 103} and alone <= set(kept)
    private = {r.doc_id: r.text for r in results["personal_values"].collect()}
    assert private.keys() == alone and "ann@mail" not in private[104] and len(private[104]) == len(kept[104].text)
    mixed = [r.doc_id for r in results["source_mix"].collect()]
    assert set(mixed) <= alone and max(mixed.count(i) for i in set(mixed)) <= 4


def test_the_whole_run_packs_full_sequences(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    room: dict[int, list] = {}
    for r in rows:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in room.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_no_documents_give_no_sequences(spark, corpus):
    folder = run_folder(spark, "corpus")
    corpus_table(spark, corpus, "documents").limit(0).write.parquet(f"{folder}/documents.parquet")
    corpus_table(spark, corpus, "labels").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
