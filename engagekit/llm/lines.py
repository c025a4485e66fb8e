"""Removing lines that repeat earlier lines of the corpus, exactly or nearly.

Two lines match if the Jaccard similarity of their sets of five-word shingles
is at least 0.8. All matches are found by an exact set-similarity join:

* Equal lines are one entry, whatever their number.
* Shingles are ordered by rarity, rated by how often their words occur. Two
  matching lines share a shingle among their first few (the prefix), so only
  those are joined; rare ones come first, which keeps the join small.
* The sizes of both sets and the places of the shared shingle bound the
  similarity a pair can still reach, and so do signatures of both sets; pairs
  that can't reach 0.8 are dropped in the join.
* The shingle sets of what is left are read from the texts and compared.

A line goes if an earlier line, by (doc_id, line number), matches it. One such
line is enough, so lines are first compared with the earliest line that has
the same shingle. That settles nearly all copies in a large group; only the
lines still open are then compared with all earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import shingles
from engagekit.llm.text import parted, read
from engagekit.session import fresh_location, freed_shuffles, record_locations, remove_folder
from engagekit.sources.store import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RARITY_BUCKETS = 1 << 16
SIGNATURE = [f"bits{i}" for i in range(4)]  # 64 bits each


def _lines_of(found: shingles.Words, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line with a word: its text's number, its number there, its hash and its number of words."""
    lines, firsts, n_words = np.unique(found.lines, return_index=True, return_counts=True)
    until = np.cumsum([t.count(b"\n") + 1 for t in texts])
    doc = np.searchsorted(until, lines, side="right")
    keys = shingles.sequence_hashes(found.hashes, firsts, n_words).view(np.int64)
    return doc, (lines - np.concatenate([[0], until])[doc]).astype(np.int32), keys, n_words


def _places(docs: DataFrame, min_words: int, path: str) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, line, key) of lines with ``min_words`` words, stored at ``path``, and how common the words of all texts are.

    The second is about the binary logarithm of how often the words of each
    hash bucket occur. Both come from one reading of the texts.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "line", "key", "n"]
        counts = np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for batch in batches:
            for start, texts in shingles.blocks(batch.column("text").to_pylist()):
                found = shingles.find_words(b"\n".join(texts))
                counts += np.bincount((found.hashes % np.uint64(RARITY_BUCKETS)).astype(np.int64),
                                      minlength=RARITY_BUCKETS)
                doc, line, keys, n_words = _lines_of(found, texts)
                kept = n_words >= min_words
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(start + doc[kept])), pa.array(line[kept]), pa.array(keys[kept]),
                    pa.nulls(np.count_nonzero(kept), pa.int64())], names=names)
        seen = np.flatnonzero(counts)  # the buckets follow the lines, as rows with a count
        yield pa.RecordBatch.from_arrays([pa.nulls(len(seen), pa.int64()), pa.array(seen.astype(np.int32)),
                                          pa.nulls(len(seen), pa.int64()), pa.array(counts[seen])], names=names)

    found = materialize(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id bigint, line int, key bigint, n bigint"), path)
    # one row per bucket at most, so the table has a fixed size
    rows = found.where("n IS NOT NULL").groupBy(F.col("line").alias("bucket")).agg(F.sum("n").alias("n")).toPandas()
    logs = np.zeros(RARITY_BUCKETS)
    logs[rows["bucket"].to_numpy(dtype=np.int64)] = np.log2(rows["n"].to_numpy(dtype=float) + 1)
    return found.where("doc_id IS NOT NULL").select("doc_id", "line", "key"), logs


def _ordered_sets(found: shingles.Words, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (line, shingle), the rarest first within each line.

    A shingle's first byte is its commonness, so that shingles sort by rarity
    and equal shingles stay equal; the other 56 bits are its hash.
    """
    often = frequencies[(found.hashes % np.uint64(RARITY_BUCKETS)).astype(np.int64)]
    last = np.searchsorted(found.lines, found.lines, side="right")
    sums = np.concatenate([[0.0], np.cumsum(np.round(often))])
    until = np.minimum(np.arange(len(often)) + SHINGLE_WORDS, last)
    common = np.clip(sums[until] - sums[:-1], 0, 255).astype(np.uint64)
    hashes, lines = shingles.find_shingles(found.hashes, found.lines, SHINGLE_WORDS)
    first = np.ones(len(often), dtype=bool)
    first[1:] = found.lines[1:] != found.lines[:-1]
    common = common[first | (np.arange(len(often)) + SHINGLE_WORDS <= last)]
    tokens = common << np.uint64(56) | hashes >> np.uint64(8)
    order = np.argsort(tokens)
    if len(lines) and lines[-1] < 1 << 16:
        lines = lines.astype(np.uint16)  # sorted by radix
    order = order[np.argsort(lines[order], kind="stable")]
    tokens, lines = tokens[order], lines[order]
    fresh = np.ones(len(tokens), dtype=bool)
    fresh[1:] = (tokens[1:] != tokens[:-1]) | (lines[1:] != lines[:-1])
    return tokens[fresh], lines[fresh]


def _signatures(tokens: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Of each set, the parity of its tokens in each of 256 classes, as four numbers.

    A token in only one of two sets changes one bit, so two signatures never
    differ in more bits than the sets differ in tokens.
    """
    bits = np.uint64(1) << (tokens & np.uint64(63))
    which = tokens >> np.uint64(6) & np.uint64(3)
    return [np.bitwise_xor.reduceat(np.where(which == np.uint64(i), bits, np.uint64(0)), begins).view(np.int64)
            for i in range(len(SIGNATURE))]


def _mark_lines(docs: DataFrame, frequencies: np.ndarray, min_words: int) -> DataFrame:
    """(doc_id, line, key, size, prefix, signature) of lines with ``min_words`` words; equal lines have equal keys."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)  # RARITY_BUCKETS numbers

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, texts in shingles.blocks(batch.column("text").to_pylist()):
                found = shingles.find_words(b"\n".join(texts))
                if not len(found.lines):
                    continue
                tokens, of = _ordered_sets(found, shared.value)
                doc, line, keys, n_words = _lines_of(found, texts)
                sizes = np.unique(of, return_counts=True)[1]
                kept = n_words >= min_words
                prefix = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
                begin = np.cumsum(sizes) - sizes
                taken = (np.arange(len(tokens)) - np.repeat(begin, sizes)) < np.repeat(np.where(kept, prefix, 0), sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[start + doc][kept]), pa.array(line[kept]),
                    pa.array(keys[kept]), pa.array(sizes[kept].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix[kept])]).astype(np.int32)),
                                             pa.array(tokens[taken].view(np.int64))),
                    *[pa.array(bits[kept]) for bits in _signatures(tokens, begin)]],
                    names=["doc_id", "line", "key", "size", "prefix", *SIGNATURE])

    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        mark, "doc_id bigint, line int, key bigint, size int, prefix array<bigint>, "
        + ", ".join(f"{c} bigint" for c in SIGNATURE))


def _shared_shingles(firsts: DataFrame, where: str) -> DataFrame:
    """One row per different line and prefix shingle that another line has in its prefix too."""
    tokens = firsts.select("key", F.posexplode("prefix").alias("place", "token"))
    # most shingles are in one line only; without them little is left to join
    shared = materialize(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token"), f"{where}/tokens")
    return materialize(parted(tokens, shared, "token")[0].join(shared, "token").join(firsts.drop("prefix"), "key"), f"{where}/shared")


def _candidates(lines: DataFrame, others: DataFrame) -> DataFrame:
    """(later, earlier): keys of ``lines`` with those of earlier ``others`` that may match, both from `_shared_shingles`."""
    one, two = lines.alias("one"), others.alias("two")
    size_a, size_b, place_a, place_b = (F.col(c) for c in ("one.size", "two.size", "one.place", "two.place"))
    both = size_a + size_b
    overlap = F.lit(SIMILARITY / (1 + SIMILARITY)) * both - F.lit(1e-9)
    differing = sum((F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}"))) for c in SIGNATURE), F.lit(0))
    return (one.join(two, F.col("one.token") == F.col("two.token"))
            .where((F.col("two.first") < F.col("one.first"))
                   & (F.least(size_a, size_b) >= F.lit(SIMILARITY) * F.greatest(size_a, size_b) - F.lit(1e-9))
                   & (F.least(size_a - place_a, size_b - place_b) >= overlap)
                   & (differing <= both - 2 * overlap))
            .select(F.col("one.key").alias("later"), F.col("two.key").alias("earlier")).distinct())


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, tokens): the full shingle sets of the ``wanted`` lines (doc_id, lines), read from their texts."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, sets = [], []
            for text, lines in zip(batch["text"], batch["lines"]):
                parts = text.encode("utf-8", "replace").split(b"\n")
                for want in lines:
                    found = shingles.find_words(parts[want["line"]])
                    keys.append(want["key"])
                    sets.append(np.unique(shingles.find_shingles(found.hashes, found.lines, SHINGLE_WORDS)[0])
                                .view(np.int64))
            yield pd.DataFrame({"key": keys, "tokens": sets})

    return parted(docs.select("doc_id", "text"), wanted)[0].join(wanted, "doc_id").select("text", "lines").mapInPandas(
        cut, "key bigint, tokens array<bigint>").dropDuplicates(["key"])


def _matched(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, where: str) -> DataFrame:
    """(key) of every line that really matches an earlier one among ``pairs``."""
    pairs = materialize(pairs, f"{where}/pairs")
    wanted = (pairs.select(F.col("later").alias("key")).union(pairs.select("earlier")).distinct().join(firsts, "key")
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "key")).alias("lines")))  # one document's
    # stored, so that Spark knows its size before it decides whether the texts are shuffled
    sets = materialize(_shingle_sets(docs, materialize(wanted, f"{where}/wanted")), f"{where}/sets")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return materialize(
        pairs.join(sets.select(F.col("key").alias("later"), F.col("tokens").alias("tokens_a")), "later")
        .join(sets.select(F.col("key").alias("earlier"), F.col("tokens").alias("tokens_b")), "earlier")
        .where(shared >= F.lit(SIMILARITY) * (F.size("tokens_a") + F.size("tokens_b") - shared) - F.lit(1e-9))
        .select(F.col("later").alias("key")).distinct(), f"{where}/matched")


def repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """(doc_id, line) of every line that matches an earlier one; lines count from 0.

    Lines under five words match equal ones only. Blank lines stay, and so do
    lines with fewer than ``min_words`` words.
    NULL and empty texts have no lines to remove, and documents with a NULL
    doc_id are left alone. Rows that repeat a doc_id are the same document:
    their lines keep or lose their places together.
    """
    where = fresh_location(docs.sparkSession, "lines")
    places, frequencies = _places(docs, min_words, f"{where}/places")
    firsts = materialize(_mark_lines(docs, frequencies, min_words).groupBy("key").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.first("prefix").alias("prefix"),
        *[F.min(c).alias(c) for c in ("size", *SIGNATURE)]), f"{where}/firsts")
    lines = _shared_shingles(firsts, where)
    firsts = materialize(firsts.select("key", "first"), f"{where}/first_places")
    remove_folder(docs.sparkSession, f"{where}/firsts")  # its shingles aren't needed any more
    earliest = lines.groupBy("token").agg(F.min(F.struct("first", "key", "size", "place", *SIGNATURE)).alias("of")).select(
        "token", "of.*")
    settled = _matched(docs, _candidates(lines, materialize(earliest, f"{where}/earliest")), firsts, f"{where}/settled")
    rest = _matched(docs, _candidates(lines.join(settled, "key", "left_anti"), lines), firsts, f"{where}/rest")
    later = settled.union(rest).select(F.col("key").alias("later"))
    verdicts = materialize(firsts.join(later, F.col("key") == F.col("later"), "left")
                           .select("key", "first", F.col("later").isNotNull().alias("goes")), f"{where}/verdicts")
    return places.join(verdicts, "key").where(
        F.col("goes") | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line").distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """``docs`` with the same rows and columns, and texts without the lines that repeat earlier ones.

    ``docs`` is read several times; store it first if it takes long to compute or differs between runs.
    """
    @F.pandas_udf("string")
    def rest(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def keep(text, lines):
            if text is None or lines is None:
                return text
            drop = set(lines)
            return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)
        return pd.Series([keep(t, g) for t, g in zip(texts, gone)], dtype=object)

    spark, steps = docs.sparkSession, []
    path = fresh_location(spark, "gone")
    with record_locations(steps), freed_shuffles(spark):
        gone = materialize(repeated_lines(docs, min_words).groupBy(F.col("doc_id").alias("__of"))
                           .agg(F.collect_list("line").alias("__gone")), path)
    for step in steps:  # stored only to find these lines
        remove_folder(spark, step)
    shortened, whole = parted(docs, gone.select(F.col("__of").alias("doc_id")))
    return shortened.join(gone, F.col("doc_id") == F.col("__of"), "left").select(
        *[rest("text", "__gone").alias(c) if c == "text" else c for c in docs.columns]).unionByName(whole)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of ``documents`` without the lines that repeat earlier ones."""
    return without_repeated_lines(read(spark, base_dir, "documents")).select("doc_id", "text")
