"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a budget of words. Whole passes over the source (epochs) come
first; the rest of the budget is filled by a weighted sample drawn with
exponential keys (Efraimidis and Spirakis): a document's key is an
exponential random number divided by its quality weight, and documents are
taken in key order until the budget is reached.

The order is never computed for a whole source. Keys are cut into ``BINS``
equal shares; a running sum over a source's bins finds the one in which the
budget runs out, and only that bin's documents are sorted. What comes out is
one cut-off per source, so the choice for a document depends on its own row
and its source's cut-off alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.ranking import number_rows
from engagekit.llm.text import read, word_count
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

BINS = 4096
WEIGHTS = (5.0, 2.0, 1.0)  # for the sources in order of their names, repeating
MAX_EPOCHS = 3
SYMBOLS = "#*$%&|<>"


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls as symbols such as # or | crowd a text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.lit(1.0) - 4 * (1 - plain))


def sampling_position(doc_id: Column, weight: Column, seed: int) -> Column:
    """The document's exponential key, mapped to 0..1 without changing the order of keys.

    Depends only on the id, the weight and the seed, so reruns agree.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(1.0) - F.exp(F.log(draw) / weight)


def budgets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add each source's target: its share of all words by weight, at most ``max_epochs`` times its own size.

    ``sources`` has source and source_size. Sources take the weights in
    order of their names (by code point, NULL last), repeating. What a capped
    source can't take is shared again among the others by weight until no
    target is above its cap: each pass is one aggregate over the sources.
    """
    ordered = number_rows(sources, [F.col("source").asc_nulls_last()], "__n", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("__n") % len(weights) + 1).cast("int"))
    weighted = materialize(
        ordered.select("source", "source_size", weight.alias("weight"),
                       (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")),
        fresh_location(sources.sparkSession, "sources"))
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, capped_before = 0.0, -1
    while True:  # ends after as many passes as sources reach their cap in turn, at the latest
        full = F.col("weight") * F.lit(share) > F.col("cap") if capped_before >= 0 else F.col("cap") <= 0
        row = weighted.agg(F.count_if(full).alias("capped"), F.sum(F.when(full, F.col("cap"))).alias("taken"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["capped"] == capped_before or not row["open"]:
            break
        share, capped_before = max(share, (total - (row["taken"] or 0.0)) / row["open"]), row["capped"]
    target = F.least(F.col("cap"), F.col("weight") * F.lit(share))
    return weighted.select("source", "source_size", target.alias("target"))


def cutoffs(items: DataFrame, targets: DataFrame) -> DataFrame:
    """How far each source is read: source, source_size, target, epochs, last_position and last_id.

    ``items`` (stored) has doc_id, source, size and position. A document is
    taken ``epochs`` times, and once more if (position, doc_id) is at most
    (last_position, last_id). The last document is taken if that brings the
    source nearer to its target.
    """
    spark = items.sparkSession
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("bigint")
    plan = materialize(
        targets.withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "of"), fresh_location(spark, "mix-plan"))
    cell = F.least(F.floor(F.col("position") * BINS), F.lit(BINS - 1)).cast("int")
    bins = items.groupBy("source", cell.alias("bin")).agg(F.sum("size").alias("in_bin"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    last_bins = materialize(
        bins.withColumn("before", F.coalesce(F.sum("in_bin").over(earlier), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("in_bin")))
        .select("of", "bin", "before", "rest"), fresh_location(spark, "mix-bins"))
    order = Window.partitionBy("of").orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (items.withColumn("cell", cell)
            .join(last_bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("bin")))
            .withColumn("read", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
            .where(F.col("read") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("of").agg(F.max(F.struct("position", "doc_id")).alias("last")))
    start_of_bin = F.col("bin") / F.lit(float(BINS))
    found = last_bins.join(last.withColumnRenamed("of", "of2"), F.col("of").eqNullSafe(F.col("of2")), "left").select(
        F.col("of").alias("of3"), F.coalesce("last.position", start_of_bin).alias("last_position"),
        F.coalesce("last.doc_id", F.lit(-(1 << 63))).alias("last_id"))
    return materialize(
        plan.join(found, F.col("of").eqNullSafe(F.col("of3")), "left")
        .select("of", "source_size", "target", "epochs", F.coalesce("last_position", F.lit(-1.0)).alias("last_position"),
                F.coalesce("last_id", F.lit(0)).alias("last_id")), fresh_location(spark, "mix-cutoffs"))


def _times_taken() -> Column:
    within = F.struct("position", "doc_id") <= F.struct("last_position", F.col("last_id").alias("doc_id"))
    return F.col("epochs") + F.coalesce(within, F.lit(False)).cast("int")


def _items(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       sampling_position(F.col("doc_id"), text_quality(F.col("text")), seed).alias("position"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (the source's
    budget in words), times. NULL texts have size 0; documents without a
    source form one source. Equal rows have equal keys and are taken alike.
    An empty table gives an empty result.
    """
    items = materialize(_items(docs, seed), fresh_location(docs.sparkSession, "mix-items"))
    sources = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = cutoffs(items, budgets(sources, weights, max_epochs))
    return items.join(limits, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _times_taken().alias("times"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The rows of ``docs``, all columns kept, each as often as the mix takes it."""
    items = materialize(_items(docs, seed), fresh_location(docs.sparkSession, "mix-items"))
    sources = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = cutoffs(items, budgets(sources, weights, max_epochs))
    # the choice depends on the row and its source's cut-off, so no text moves
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.col("source"),
                       sampling_position(F.col("doc_id"), text_quality(F.col("text")), seed).alias("position"))
    times = rows.join(limits, F.col("source").eqNullSafe(F.col("of"))).select("row", _times_taken().alias("times"))
    return times.where(F.col("times") > 0).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("pass")).select("row.*")


def documents_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the ``documents`` table."""
    return mix(read(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))
