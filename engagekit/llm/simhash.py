"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; each says whether more than half of the hashes of
the text's word shingles have that bit set. Texts whose fingerprints differ
in at most two bits are linked, and linked texts form groups.

Finding the pairs: a fingerprint is cut into three segments. Two differing
bits leave one segment equal, and the segment after it at most two bits
apart, so that the pair shares one of the few Golay keys of that segment
(``golay``). Joining on (equal segment, Golay key) therefore finds every
pair; the bit distance is checked in the join itself.

Equal fingerprints are one class, whatever their number, so copies never
meet in the join and a fingerprint has at most 2,080 others within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import golay
from engagekit.llm.text import lower_ascii, read
from engagekit.operators.iterative import connected_components
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

HASH_SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # (first bit, bits)


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text (already lower-cased)."""
    found = text.encode("utf-8", "surrogatepass").split() if text else []
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(min(shingle_words, len(found)))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # the bits of a very long text, a block at a time
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) per document; a NULL, empty or blank text has fingerprint zero."""
    @F.pandas_udf("bigint")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", bits(lower_ascii(F.col("text"))).alias("bits"))


def _golay_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = batch["bits"].to_numpy().view(np.uint64)
        parts = [(bits >> np.uint64(first)) & np.uint64((1 << size) - 1) for first, size in SEGMENTS]
        for i, equal in enumerate(parts):
            rows, index = golay.nearby_indices(parts[(i + 1) % len(parts)])
            key = np.uint64(i << 40) | equal[rows] << np.uint64(12) | index.astype(np.uint64)
            yield pd.DataFrame({"key": key.astype(np.int64), "bits": batch["bits"].to_numpy()[rows],
                                "first_id": batch["first_id"].to_numpy()[rows]})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` (0 to 2) bits.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable by links, itself included. Texts without words
    (NULL, empty, blank) have fingerprint zero and link like any other;
    repeated rows are linked through their equal fingerprints. An empty table
    gives an empty result.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the Golay keys find distances of 0, 1 or 2 bits")
    where = fresh_location(docs.sparkSession, "simhash")
    marked = materialize(fingerprints(docs, shingle_words), f"{where}/fingerprints")
    classes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), f"{where}/classes")
    keys = classes.where(F.col("first_id").isNotNull()).mapInPandas(
        _golay_keys, "key bigint, bits bigint, first_id bigint")
    other = keys.select("key", F.col("bits").alias("other_bits"), F.col("first_id").alias("b"))
    links = (keys.join(other, "key")
             .where((F.col("bits") < F.col("other_bits"))
                    & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits))
             .select(F.col("first_id").alias("a"), "b"))
    groups = connected_components(links, f"{where}/components")
    labelled = materialize(
        classes.join(groups, classes["first_id"] == groups["id"], "left")
        .select("bits", F.coalesce("component_id", "first_id").alias("component_id")), f"{where}/groups")
    return marked.join(labelled, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` from each group, with all its columns: the one with the smallest doc_id.

    Rows count one by one, also if they repeat a doc_id. Rows without a doc_id
    are kept only where nothing else in their group has one.
    """
    # stored, so that each row keeps its number
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), fresh_location(docs.sparkSession, "rows"))
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), shingle_words, max_bits)
    kept = (groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__row")).alias("first"))
            .select("first.__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def documents_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, base_dir, "documents"))
