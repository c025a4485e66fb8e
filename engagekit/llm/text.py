"""What a word is, for every operator on texts: a run of characters other
than the six ASCII blanks (space, tab, line feed, vertical tab, form feed,
carriage return)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BITS = 1 << 28
BLANKS = r"[\x20\x09-\x0D]+"
_CONTROL_BLANKS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and blank texts."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _CONTROL_BLANKS, " " * len(_CONTROL_BLANKS))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.size(words(text)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parted(rows: DataFrame, wanted: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose ``key`` may be in the stored table ``wanted``, and those whose key isn't.

    Only the first has to be joined with ``wanted``, so the other rows don't
    move. Each wanted key sets one of eight times as many bits, which are
    broadcast (``MOST_BITS`` at most, 32 MB); few other keys hit a bit that is set.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(min(8 * wanted.count() + 1, MOST_BITS)))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    bits = F.broadcast(wanted.where(F.col(key).isNotNull()).groupBy(bucket.alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    hit = (bucket == F.col("__bucket")) & (F.getbit(byte, bit % 8) == 1)
    return rows.where(F.col(key).isNotNull()).join(bits, hit, "left_semi"), rows.join(bits, hit, "left_anti")


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table of a folder of Parquet exports."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")
