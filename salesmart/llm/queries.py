"""Corpus jobs over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    licenses,
    mixing,
    packing,
    pseudonyms,
    simhash,
    token_files,
    topk,
    toxicity,
    url_filter,
    vector_dedup,
    whitening,
)
from salesmart.llm.storage import corpus_table
from salesmart.llm.tokens import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from salesmart.session import run_folder


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, sources weighing 5, 2, 1 in turn."""
    documents = corpus_table(spark, folder, "documents")
    mixed = mixing.mix(documents, mixing.ranked_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files, read them back, and return a checksum of each document's."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(corpus_table(spark, folder, "documents"), path, vocabulary_path(WORD_VOCABULARY), end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(corpus_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_documents(documents: DataFrame, capacity: int = 1024) -> DataFrame:
    """The token ids of every piece of the documents, and the piece's place in the training sequences."""
    pieces = packing.token_pieces(documents, capacity, vocabulary_path(BYTE_VOCABULARY), end_id=2)
    return packing.pack(pieces, capacity).withColumn("ids", packing.wide_ids("ids", "length"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over 4-word shingles and its group within 4 bits."""
    found = simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document: how many, where, and under which labels.

    The score is 1 where a notice or a licence text matches, 0.5 where a licence is only named.
    """
    found = licenses.scan_licenses(corpus_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["kind"] == "phrase")
    starts = F.transform(phrases, lambda m: m["first"])

    def joined(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > F.size(phrases), 1.0).when(F.size(phrases) > 0, 0.5).otherwise(0.0).alias("score"),
    )


TOXIC_FROM = 0.3  # documents with this score or more count as toxic


def _held_out() -> Column:
    """A quarter of all documents, kept from training to measure the scores on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train(documents, corpus_table(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a field trained on the labelled documents that are not held out."""
    documents = corpus_table(spark, folder, "documents")
    model = toxicity_model(spark, documents, folder)
    scored = documents.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.spans"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms, and how many of each kind it held.

    The key is read from the session setting ``spark.salesmart.pseudonym.key``; see ``pseudonym_key``.
    """
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise_documents(documents, pseudonym_key(spark), found="found")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the pseudonyms.

    Where none is set, a session on a single machine gets a public key, fit for trials.  On a cluster each call then draws a
    new secret, so that nobody can undo the pseudonyms; they agree within a run but not between runs.
    """
    if key := spark.conf.get("spark.salesmart.pseudonym.key", None):
        return key.encode()
    return b"trial" if spark.sparkContext.master.startswith("local") else secrets.token_bytes(32)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more, and the groups they form."""
    return vector_dedup.near_duplicate_vectors(corpus_table(spark, folder, "embeddings"), cosine=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by inner product, of every one whose id is divisible by 50."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("v"))
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding's place along the leading components, one row for each, with what the components explain."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", topk.quantised(F.col("embedding")).alias("x"))
    model = whitening.fit_whitening(vectors, components)
    found = whitening.whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


# Where pages may come from; the longest rule that fits an address decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or by what they decided for similar addresses."""
    return url_filter.judge_urls(corpus_table(spark, folder, "pages"), URL_RULES)
