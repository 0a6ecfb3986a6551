"""Mixing sources to target weights, without sorting the corpus.

Each document has a fixed hash.  A source that needs more words than it has is
repeated whole as often as that fits; the rest of its budget goes to the documents whose
hash lies below a threshold.  The thresholds come from histograms: words are
summed by source and hash bucket, the bucket in which the running sum
crosses the budget is split into finer buckets, and only its documents are
summed again.  A larger budget keeps every document that a smaller one
takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored, unused_name

BUCKET_BITS = 10
LEVELS = 4  # 2 ** 40 hash buckets in the end


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(doc_id: Column) -> Column:
    return F.xxhash64(doc_id)


def targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the words to take from each, as ``target``.

    The sources share the sum of all sizes by weight.  None takes more than
    ``most`` times its size; what it leaves is shared by the others by weight.
    """
    cap = F.col("source_size") * F.lit(float(most))
    by_need = Window.orderBy(cap / F.col("weight"), "source")  # those that reach their cap first
    before, onwards = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    ranked = sources.withColumn("_level", level)
    # The first source whose cap is not reached sets the words per unit of weight for all after it.
    free = F.when(cap / F.col("weight") >= F.col("_level"), F.struct((cap / F.col("weight")).alias("need"), "_level"))
    return ranked.withColumn("_free", F.min(free).over(everything)["_level"]).select(
        *sources.columns, F.least(cap, F.coalesce(F.col("weight") * F.col("_free"), cap)).alias("target")
    )


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source of ``budgets`` (``source``, ``source_size``, ``target``), its ``copies`` and ``threshold``.

    ``sizes`` has ``source``, ``size`` and ``hash`` of every document.  A document is
    taken ``copies`` times, and once more if its hash is below the threshold, both read as unsigned.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = budgets.withColumn("copies", whole.cast("int")).select(
        "source",
        "copies",
        F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
    )
    for step in range(1, LEVELS + 1):
        shift = 64 - step * BUCKET_BITS
        bucket = F.shiftrightunsigned("hash", shift)
        inside = F.shiftrightunsigned(F.col("hash"), shift + BUCKET_BITS) if step > 1 else F.lit(0).cast("long")
        histogram = (
            sizes.withColumn("_in", inside)
            .join(state, sizes.source.eqNullSafe(state.source) & (F.col("_in") == F.col("prefix")))
            .groupBy(state.source, "copies", "prefix", "left", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        crossed = (
            histogram.withColumn("upto", F.sum("words").over(running))
            .where("upto > left")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words")).alias("at"))
            .withColumnRenamed("source", "_source")
        )
        # Where no bucket crosses the budget, all of the documents looked at are taken.
        end = F.shiftleft(F.col("prefix") + F.lit(1), BUCKET_BITS)
        state = state.join(crossed, state.source.eqNullSafe(F.col("_source")), "left").select(
            "source",
            "copies",
            F.coalesce("at.bucket", end).alias("prefix"),
            F.coalesce("at.left", F.lit(0.0)).alias("left"),
            F.col("at.words").alias("words"),
        )
        if step < LEVELS:
            state = state.drop("words")
    nearer = F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)  # the last bucket goes where it errs less
    return state.select("source", "copies", (F.col("prefix") + nearer).alias("threshold"))


def takes(document_hash: Column, has_words: Column, copies: Column, threshold: Column) -> Column:
    """How often a document is taken; one without words adds nothing to its source and is taken once at most."""
    below = F.shiftrightunsigned(document_hash, 64 - LEVELS * BUCKET_BITS) < threshold
    drawn = copies + F.when(below, 1).otherwise(0)
    return F.when(has_words, drawn).otherwise(F.least(drawn, F.lit(1)))


def _plan(documents: DataFrame, weights: DataFrame, most: float, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The size and hash of every document, and what to take from each source."""
    sizes = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"), "source", word_count(F.col(text)).alias("size"), document_hash(F.col(doc_id)).alias("hash")
        ),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    listed = totals.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    budgets = stored(targets(listed, most), "budgets")
    limits = thresholds(sizes, budgets).withColumnRenamed("source", "_source")
    plan = budgets.join(limits, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("copies").alias("_copies"), F.col("threshold").alias("_threshold")
    )
    return sizes, stored(plan, "mix")  # one row for each source


def mix(documents: DataFrame, weights: DataFrame, most: float = 3.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its source's target and the ``copies`` that the mix takes of it.

    ``weights`` has ``source`` and a positive ``weight``; a null source is a source of its
    own, and documents of sources not listed are not returned.  Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``copies``.  Null and empty texts have
    no words and are taken once at most.  Repeated ids of a source are taken or left together.
    """
    sizes, plan = _plan(documents, weights, most, doc_id, text)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        takes(F.col("hash"), F.col("size") > 0, F.col("_copies"), F.col("_threshold")).alias("copies"),
    )


def mixed(documents: DataFrame, weights: DataFrame, most: float = 3.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: each of ``documents`` as often as :func:`mix` takes it, with all its columns."""
    _, plan = _plan(documents, weights, most, doc_id, text)
    copies, taken = unused_name(documents, "copies"), unused_name(documents, "taken")
    has_words = F.coalesce(F.col(f"d.`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    drawn = takes(document_hash(F.col(f"d.`{doc_id}`")), has_words, F.col("p._copies"), F.col("p._threshold"))
    found = documents.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p._source")))
    found = found.select("d.*", drawn.alias(copies))
    return found.withColumn(taken, F.explode(F.array_repeat(F.lit(True), F.col(copies)))).drop(copies, taken)


def ranked_weights(documents: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: ``cycle`` repeated over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return documents.select("source").distinct().select("source", weight.alias("weight"))
