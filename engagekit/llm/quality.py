"""Quality rules for documents: plain counts, and how much a text reads like
trusted documents rather than like the whole corpus.

The likeness is a log-likelihood ratio. Words and word pairs are hashed to a
fixed number of buckets; two multinomials over the buckets are counted, one
from trusted documents, one from every document; a document scores the mean
of ``log(p_trusted / p_corpus)`` over its words and pairs. Long and short
documents are thereby on one scale, and one threshold decides for all.

Everything is made of built-in functions. The counts need one pass over the
texts, of which only bucket sums are shuffled, and the scores another, with
no shuffle at all: the ratios are one array of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import read, words
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

BUCKETS = 1 << 16
TRUSTED_SAMPLE = 20_000
MIN_SCORE = -0.1
MIN_WORDS = 50
MAX_REPEATED = 0.5
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur twice or more in ``w``.

    A window's hash and its place share one long (the place in the low bits),
    so that one sort of plain numbers brings equal windows together.
    """
    place_bits = F.length(F.bin(F.size("w")))
    df = df.withColumn("s", place_bits).withColumn("windows", F.expr(
        "sort_array(transform(w, (x, i) -> shiftleft(xxhash64(x, get(w, i + 1), get(w, i + 2)), s) | i))"))
    df = df.withColumn("places", F.expr("""
        sort_array(transform(
          filter(windows, (x, j) -> coalesce(shiftright(x, s) = shiftright(get(windows, j - 1), s), false)
                                 or coalesce(shiftright(x, s) = shiftright(get(windows, j + 1), s), false)),
          x -> x & (shiftleft(1L, s) - 1)))"""))
    return df.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(places, (x, j) -> least(3L, coalesce(get(places, j + 1), x + 3) - x)), 0L, (a, x) -> a + x)
        """)).drop("s", "windows", "places")


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row: row (the input row), w (its words) and the counts that ``judge`` describes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)
    counted = docs.select(
        F.struct(*docs.columns).alias("row"), words(text).alias("w"),
        F.length(F.translate(text, _BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"))
    counted = counted.select(
        "row", "w", F.size("w").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    return _repeated_words(counted)


def _bucket(*parts: str, buckets: int) -> str:
    return f"cast(pmod(xxhash64({', '.join(parts)}), {buckets}) as int)"


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, ratio) for every bucket: log of its share in the trusted documents over its share in all.

    ``trusted_ids`` (doc_id) must be small enough to broadcast. Each bucket
    counts half an occurrence more than seen, so none has probability zero.
    Without any trusted word all ratios are 0.
    """
    trusted = F.broadcast(trusted_ids.select(F.col("doc_id").alias("trusted_id")).distinct())
    seen = (docs.select("doc_id", words(F.col("text")).alias("w"))
            .join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
            .select(F.col("trusted_id").isNotNull().cast("int").alias("trusted"), F.explode(F.expr(
                f"""concat(transform(w, x -> {_bucket('x', buckets=buckets)}),
                           transform(w, (x, i) -> {_bucket('x', 'get(w, i + 1)', '1', buckets=buckets)}))"""))
                    .alias("bucket")))
    counts = materialize(seen.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("t")),
                         fresh_location(docs.sparkSession, "ngram-counts"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("t"), F.lit(0)).alias("t")).first()
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    smooth = buckets / 2

    def share(column: str, all_seen: int) -> Column:
        return (F.coalesce(column, F.lit(0)) + F.lit(0.5)) / F.lit(all_seen + smooth)

    ratio = F.log(share("t", total["t"]) / share("n", total["n"])) if total["t"] else F.lit(0.0)
    return every.join(counts, "bucket", "left").select("bucket", ratio.alias("ratio"))


def trusted_sample(labels: DataFrame, size: int = TRUSTED_SAMPLE) -> DataFrame:
    """At most ``size`` ids of documents labelled good and not toxic, the same ones on every run."""
    return (labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))


def _judged_rows(docs: DataFrame, trusted_ids: DataFrame, min_score: float, buckets: int) -> DataFrame:
    ratios = materialize(
        log_ratios(docs, trusted_ids, buckets)
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))), lambda x: x["ratio"]).alias("ratios")),
        fresh_location(docs.sparkSession, "ngram-ratios"))
    score = F.expr(f"""
        aggregate(transform(w, (x, i) -> get(ratios, {_bucket('x', buckets=buckets)})
                                       + get(ratios, {_bucket('x', 'get(w, i + 1)', '1', buckets=buckets)})),
                  0D, (a, x) -> a + x) / greatest(2 * n_words, 1)""")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > F.lit(MAX_REPEATED) * F.col("n_words"))
    return (text_counts(docs).withColumn("ratios", ratios.scalar()).withColumn("score", score)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score)))


def judge(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE, buckets: int = BUCKETS) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word equal to an earlier line), n_repeat_words,
    base_failed (fewer than 50 words, or over half of them in repeated
    three-word windows), kept, score. A document is kept if it passes the
    base rules and scores at least ``min_score``. NULL and blank texts have
    no words, score 0 and fail. Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    return _judged_rows(docs.select("doc_id", F.col("text")), trusted_ids, min_score, buckets).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")


def good_documents(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE,
                   buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    # stored first: Spark would move a filter on the verdict to the scan and compute the whole verdict twice
    judged = materialize(_judged_rows(docs, trusted_ids, min_score, buckets).select("row", "kept"),
                         fresh_location(docs.sparkSession, "judged"))
    return judged.where("kept").select("row.*")


def documents_judged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every row of ``documents``; the documents that ``labels`` calls good are the trusted ones."""
    return judge(read(spark, base_dir, "documents"), trusted_sample(read(spark, base_dir, "labels")))
