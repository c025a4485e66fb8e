"""Cutting a corpus into shards of bounded size by extendible hashing.

Documents are hashed; a shard holds the documents whose hashes start with the
same bits. A shard over the byte limit is split on one more bit, and only
that shard, so that a growing corpus moves few documents. A directory maps
each prefix of as many bits as the deepest shard uses to its shard.

The documents are never sorted or moved for this: their sizes are summed by
prefix, and the splits are decided on these sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

SHARD_BYTES = 64 << 20
MAX_BITS = 62


def _prefix(key: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a hash of MAX_BITS bits."""
    return F.call_function("shiftright", key, (F.lit(MAX_BITS) - bits).cast("int"))


def hashed_sizes(docs: DataFrame, max_bytes: int, columns: Sequence[str]) -> DataFrame:
    """Store and return ``columns`` of ``docs`` with each row's hash (__key) and text size (__bytes).

    Rows of one doc_id share a hash, unless they exceed a shard together:
    those are spread by their position, as no hash of the id could split them.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select("*", F.col("doc_id").alias("__id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("__bytes"),
                    F.monotonically_increasing_id().alias("__row"))
        .select(*columns, "__id", "__bytes", "__row"), fresh_location(spark, "shard-sizes"))
    heavy = materialize(
        sized.groupBy("__id").agg(F.sum("__bytes").alias("__sum"), F.count("*").alias("__n"))
        .where((F.col("__n") > 1) & (F.col("__sum") > max_bytes)).select(F.col("__id").alias("__heavy_id")), fresh_location(spark, "repeated-ids"))
    plain = F.shiftrightunsigned(F.xxhash64("__id"), 64 - MAX_BITS)
    if heavy.isEmpty():
        return sized.select(*columns, "__bytes", plain.alias("__key"))
    spread = F.shiftrightunsigned(F.xxhash64("__id", "__row"), 64 - MAX_BITS)
    marked = heavy.withColumn("__heavy", F.lit(True))
    return sized.join(marked, F.col("__id").eqNullSafe(F.col("__heavy_id")), "left").select(
        *columns, "__bytes", F.when(F.col("__heavy"), spread).otherwise(plain).alias("__key"))


def directory(sizes: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """(cell, shard) for every prefix in use, and the number of bits of a cell.

    ``sizes`` has __key and __bytes. Cells get more bits until each fits a
    shard or holds one document. A cell's shard is then the shortest prefix
    whose documents fit together.
    """
    spark = sizes.sparkSession
    total = sizes.agg(F.coalesce(F.sum("__bytes"), F.lit(0))).first()[0]
    bits = max(0, math.ceil(math.log2(max(total, 1) / max_bytes)) + 1)
    while True:
        cells = materialize(
            sizes.groupBy(_prefix(F.col("__key"), bits).alias("cell"))
            .agg(F.sum("__bytes").alias("bytes"), F.min("__key").alias("low"), F.max("__key").alias("high")),
            fresh_location(spark, "shard-cells"))
        too_large = (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))
        if bits >= MAX_BITS or cells.where(too_large).isEmpty():
            break
        bits = min(MAX_BITS, bits + 2)
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.call_function("shiftright", F.col("cell"), F.lit(bits) - F.col("depth")))
    fitting = materialize(
        levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"))
        .where((F.col("bytes") <= max_bytes) | (F.col("depth") == bits)).select("depth", "prefix"),
        fresh_location(spark, "shard-prefixes"))
    shortest = levels.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "prefix")).alias("top"))
    name = F.when(F.col("top.depth") == 0, F.lit("all")).otherwise(
        F.lpad(F.bin("top.prefix"), F.col("top.depth"), F.lit("0")))
    return materialize(shortest.select("cell", name.alias("shard")), fresh_location(spark, "shard-directory")), bits


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with the name of their shard and the size of their text.

    Returns ``columns`` of ``docs`` (default: all), shard and text_bytes;
    columns of ``docs`` with these two names are replaced. A shard is named
    by the hash bits its documents share ("all" if one shard holds
    everything). Its texts have at most ``max_bytes`` bytes of UTF-8, unless
    it is one larger document. NULL texts have size 0. Rows without a doc_id,
    and repeated rows, are sharded like others. An empty table gives an empty
    result.
    """
    columns = [c for c in columns or docs.columns if c not in ("shard", "text_bytes")]
    sizes = hashed_sizes(docs, max_bytes, columns)
    cells, bits = directory(sizes, max_bytes)
    names = cells.select(F.col("cell").alias("__cell"), F.col("shard").alias("__shard"))
    return sizes.withColumn("__cell", _prefix(F.col("__key"), bits)).join(names, "__cell").select(
        *columns, F.col("__shard").alias("shard"), F.col("__bytes").alias("text_bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``path`` as Parquet, one folder ``shard=...`` with one file for each shard."""
    assigned = assign_shards(docs, max_bytes).drop("text_bytes")
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)


def documents_sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document of the ``documents`` table: doc_id, shard, text_bytes."""
    return assign_shards(read(spark, base_dir, "documents"), columns=["doc_id"])
