"""Benchmark passages in a training corpus, found by winnowing.

Both sides are read as runs of lower-cased words. Of every few neighbouring
runs of k words the one with the smallest hash is a fingerprint. A span that
two texts share has the same fingerprints in both, at least one for every
``window`` words, so joining fingerprints misses no shared span of that
length while only a third of the corpus's runs take part. Each hit is then
extended: the windows around it are looked up among those of the benchmark.

Windows are compared by 64-bit hashes, after their fingerprints have matched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm.text import read
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

WINDOW = 10
BROADCAST_ROWS = 2_000_000  # fingerprints of the benchmark, up to which every executor gets them all

# words are runs of ASCII letters and digits and of all that lies beyond ASCII; on UTF-8 bytes,
# this makes them lower case and the rest blanks
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 20  # bytes of a text that are held as words at a time
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of words, remembered up to a number of different words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _pieces(text: bytes, hashes: _Hashes, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the first word, word hashes) of consecutive pieces of a text that share ``overlap`` words."""
    plain = text.translate(_PLAIN)
    start, before, tail = 0, 0, np.zeros(0, np.uint64)
    while start < len(plain):
        stop = plain.find(b" ", start + _PIECE)
        stop = len(plain) if stop < 0 else stop
        words = plain[start:stop].split()
        piece = np.concatenate([tail, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))])
        yield before, piece
        tail = piece[max(0, len(piece) - overlap):]
        before, start = before + len(piece) - len(tail), stop


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed = mixed * _FACTOR + words[i:i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTOR
    return mixed ^ mixed >> np.uint64(29)


def _winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places with the smallest hash of some ``window`` neighbours, the first one of equals."""
    count = max(0, len(hashes) - window + 1)
    least, offset = hashes[:count].copy(), np.zeros(count, np.int64)
    for i in range(1, window):
        smaller = hashes[i:i + count] < least
        least[smaller] = hashes[i:i + count][smaller]
        offset[smaller] = i
    places = np.arange(count) + offset
    return places[np.diff(places, prepend=-1) > 0]


def _around_fingerprints(words: np.ndarray, size: int, before: int) -> tuple[np.ndarray, ...]:
    """(fingerprints, first word and number of the windows around each, hashes of all these windows)."""
    run = (size + 1) // 2
    grams, windows = _runs(words, run), _runs(words, size)
    places = _winnow(grams, size - run + 1)
    first = np.maximum(places - (size - run), 0)
    count = np.minimum(places, len(windows) - 1) - first + 1
    flat = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    return grams[places], first + before, count, windows[flat]


def _batch_of(texts: pa.RecordBatch, names: list[str], found: list[tuple]) -> pa.RecordBatch:
    """The fingerprints found in some rows of a batch, with the key columns of those rows."""
    rows, sizes, grams, first, count, windows = zip(*found) if found else [[]] * 6
    each = [len(g) for g in grams]
    key = pa.array(np.repeat(np.array(rows, np.int64), each))
    grams, first, count, windows = (np.concatenate([np.zeros(0, x), *y]) for x, y in (
        (np.uint64, grams), (np.int64, first), (np.int64, count), (np.uint64, windows)))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array(windows.view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [*(texts.column(n).take(key) for n in names), pa.array(np.repeat(np.array(sizes, np.int32), each)),
         pa.array(grams.view(np.int64)), pa.array(first), lists], names=[*names, "size", "gram", "first", "windows"])


def _fingerprints(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Fingerprints of texts for windows of each of the given sizes.

    ``texts`` has some key columns, then ``text``. Returns the keys with size,
    gram (the fingerprint), first (number of the first word of the first
    window around it) and windows (hashes of those windows, one word apart).
    """
    names = texts.columns[:-1]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            found, held = [], 0
            for row, text in enumerate(batch.column("text")):
                for before, words in _pieces(text.as_py() or b"", hashes, max(sizes, default=1) - 1):
                    for size in sizes:
                        found.append((row, size, *_around_fingerprints(words, size, before)))
                        held += len(found[-1][-1])
                if held > 500_000:
                    yield _batch_of(batch, names, found)
                    found, held = [], 0
            yield _batch_of(batch, names, found)

    schema = T.StructType([texts.schema[n] for n in names]).add("size", T.IntegerType()).add("gram", T.LongType()).add(
        "first", T.LongType()).add("windows", T.ArrayType(T.LongType()))
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(select, schema)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        inside = (np.frombuffer((t.as_py() or b"").translate(_PLAIN), np.uint8) != 32 for t in texts)
        return pa.array([int(np.count_nonzero(x[1:] > x[:-1]) + np.count_nonzero(x[:1])) for x in inside], pa.int64())

    return count(text.cast("binary"))


def _lookup(rows: DataFrame) -> DataFrame:
    """Broadcast a stored table of benchmark hashes if it is small; larger ones are joined by shuffling."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the items of a benchmark.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored. An item occurs in a document that has ``window`` consecutive
    words of it, or all its words in a row if it has fewer. Returns one row
    per row of ``docs``: doc_id, n_words, n_hit (words inside such
    occurrences) and item_ids (as strings in order, each once).

    NULL and wordless texts have no words and hit nothing. Items without an
    item_id mark words, but aren't listed. Repeated rows count like one.
    Texts of any length are read whole, piece by piece. Empty tables are
    allowed on both sides.
    """
    spark = docs.sparkSession
    where = fresh_location(spark, "contamination")
    size = F.least(word_count(F.col("text")), F.lit(window)).cast("int")
    tests = items.select(F.col("item_id").cast("string"), size.alias("own_size"), F.col("text").cast("string"))
    sizes = sorted(r[0] for r in tests.select("own_size").distinct().collect() if r[0])  # at most `window` numbers
    marks = materialize(_fingerprints(tests, sizes).where(F.col("size") == F.col("own_size")).select(
        "item_id", "size", "gram", "windows"), f"{where}/benchmark")
    grams = materialize(marks.select("size", "gram").distinct(), f"{where}/grams")
    item_windows = marks.select("item_id", "size", F.explode("windows").alias("window")).distinct()
    windows = materialize(item_windows.select("size", "window").distinct(), f"{where}/windows")

    # a document is known by its id and text, as ids may be missing or repeated
    texts = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.col("text").cast("string"))
    found = materialize(
        _fingerprints(texts, sizes).join(_lookup(grams), ["size", "gram"])
        .select("doc_id", "mark", "size", "first", F.posexplode("windows").alias("after", "window"))
        .join(_lookup(windows), ["size", "window"])
        .select("doc_id", "mark", (F.col("first") + F.col("after")).alias("place"), "size", "window").distinct(),
        f"{where}/found")
    words = found.select("doc_id", "mark", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias(
        "word")).groupBy("doc_id", "mark").agg(F.count_distinct("word").alias("n_hit"))
    named = found.select("doc_id", "mark", "size", "window").distinct().join(item_windows, ["size", "window"]).groupBy(
        "doc_id", "mark").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    counted = texts.select("doc_id", "mark", word_count(F.col("text")).alias("n_words"))
    return _with(_with(counted, words), named).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Add what was found in a document, if anything."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "mark": "found_mark"})
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("mark") == F.col("found_mark")),
                     "left").drop("found_id", "found_mark")


def documents_against_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each row of ``documents`` shares with the ``benchmark`` table, with a digest of the items' ids."""
    hits = benchmark_hits(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
