"""Passages that repeat across documents, found by MinHash banding.

A passage may stand inside other text, so texts are first cut into short
paragraphs at places that depend on the words around them alone: the same
passage is cut alike wherever it stands. Equal paragraphs are one entry,
whatever their number. Different ones are near copies if the Jaccard
similarity of their five-word shingles is at least 0.8:

* Each band is the smallest of one family of shingle hashes; as many bands
  are taken as it needs to find 95 of 100 such pairs.
* Paragraphs with a band in common are compared by a 64-bit sketch that can
  only understate how much they differ, so it drops no near copy.
* The shingles of what is left are read from the texts and compared.

Near copies form clusters. Within a cluster the document with the smallest
doc_id keeps its paragraphs; neighbouring paragraphs are given as one passage.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import shingles
from engagekit.llm.text import parted, read
from engagekit.operators.iterative import connected_components
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.95
REACH = 6  # words on each side that a cut depends on; paragraphs have about twice as many words
MIN_WORDS = 15  # shorter passages may repeat by chance


def bands_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """How many one-hash bands find a pair of this similarity with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity)))


def _paragraphs(texts: list[bytes]) -> tuple[shingles.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and of each paragraph: first word, number of words, its text's number and its place there."""
    found = shingles.find_words(b"\n".join(texts))
    if not len(found.hashes):
        return (found, *[np.zeros(0, dtype=np.int64)] * 4)
    doc = np.searchsorted(np.cumsum([t.count(b"\n") + 1 for t in texts]), found.lines, side="right")
    begins = np.ones(len(doc), dtype=bool)
    begins[1:] = doc[1:] != doc[:-1]
    following = np.append(found.hashes[1:], np.uint64(0))
    following[np.append(begins[1:], True)] = 0
    pair = shingles.mixed(found.hashes ^ shingles.mixed(following))
    # a word starts a paragraph if its hash is the smallest within reach; texts are set apart by a gap
    place = np.arange(len(doc)) + (doc + 1) * REACH
    spaced = np.full(len(doc) + (len(texts) + 1) * REACH, np.iinfo(np.uint64).max)
    spaced[place] = pair
    smallest = spaced.copy()
    for step in range(1, REACH + 1):
        np.minimum(smallest[step:], spaced[:-step], out=smallest[step:])
        np.minimum(smallest[:-step], spaced[step:], out=smallest[:-step])
    firsts = np.flatnonzero(begins | (smallest[place] == pair))
    sizes = np.diff(np.append(firsts, len(doc)))
    doc_start = np.maximum.accumulate(np.where(begins, np.arange(len(doc)), 0))
    return found, firsts, sizes, doc[firsts], firsts - doc_start[firsts]


def cut(docs: DataFrame) -> DataFrame:
    """(doc_id, start, n_words, paragraph) of all paragraphs; equal ones have equal ``paragraph`` hashes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, texts in shingles.blocks(batch.column("text").to_pylist()):
                found, firsts, sizes, doc, place = _paragraphs(texts)
                hashes = shingles.sequence_hashes(found.hashes, firsts, sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start + doc]), pa.array(place.astype(np.int32)), pa.array(sizes.astype(np.int32)),
                     pa.array(hashes.view(np.int64))], names=["doc_id", "start", "n_words", "paragraph"])

    return _texts(docs).mapInArrow(find, "doc_id bigint, start int, n_words int, paragraph bigint")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _signatures(docs: DataFrame, bands: int) -> DataFrame:
    """One row per different paragraph: paragraph, size (shingles), sketch and the bands."""
    names = ["size", "sketch", *[f"band{i}" for i in range(bands)]]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in shingles.blocks(batch.column("text").to_pylist()):
                found, firsts, sizes, _, _ = _paragraphs(texts)
                if not len(firsts):
                    continue
                hashes, of = shingles.find_shingles(found.hashes, np.repeat(np.arange(len(firsts)), sizes), SHINGLE_WORDS)
                begin = np.searchsorted(of, np.arange(len(firsts)))
                columns = [np.diff(np.append(begin, len(of))),
                           np.bitwise_or.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), begin).view(np.int64)]
                for _ in range(bands):
                    hashes = shingles.mixed(hashes + np.uint64(1))
                    columns.append(np.minimum.reduceat(hashes, begin).view(np.int64))
                keys, once = np.unique(shingles.sequence_hashes(found.hashes, firsts, sizes), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *[pa.array(c[once]) for c in columns]],
                                                 names=["paragraph", *names])

    signed = _texts(docs).mapInArrow(sign, ", ".join(f"{c} bigint" for c in ["paragraph", *names]))
    return signed.groupBy("paragraph").agg(*[F.min(c).alias(c) for c in names])  # equal in all copies


def _candidates(signatures: DataFrame, bands: int) -> DataFrame:
    """Pairs (a, b) of different paragraphs with a band in common that may be similar enough."""
    rows = signatures.select(F.posexplode(F.array(*[f"band{i}" for i in range(bands)])).alias("band", "value"),
                             F.col("paragraph").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    other = rows.select("band", "value", *[F.col(f"{c}_a" if c else "a").alias(f"{c}_b" if c else "b")
                                           for c in ("", "size", "sketch")])
    most_apart = (F.col("size_a") + F.col("size_b")) * F.lit((1 - SIMILARITY) / (1 + SIMILARITY)) + F.lit(1e-9)
    return rows.join(other, ["band", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= most_apart)
    ).select("a", "b").distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(paragraph, tokens): the shingles of the ``wanted`` paragraphs (doc_id, start, n_words, paragraph)."""
    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, sets = [], []
            for text, parts in zip(batch["text"], batch["parts"]):
                hashes = shingles.find_words(text.encode("utf-8", "replace")).hashes
                for part in parts:
                    words = hashes[part["start"]:part["start"] + part["n_words"]]
                    found = shingles.find_shingles(words, np.zeros(len(words), dtype=np.int64), SHINGLE_WORDS)[0]
                    keys.append(part["paragraph"])
                    sets.append(np.unique(found).view(np.int64))
            yield pd.DataFrame({"paragraph": keys, "tokens": sets})

    parts = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words", "paragraph")).alias("parts"))
    return parted(_texts(docs).where(F.col("text").isNotNull()), wanted)[0].join(parts, "doc_id").select("text", "parts").mapInPandas(
        read_sets, "paragraph bigint, tokens array<bigint>").dropDuplicates(["paragraph"])


def near_copies(docs: DataFrame, paragraphs: DataFrame, where: str) -> DataFrame:
    """Pairs (a, b) of different paragraphs that are near copies of each other."""
    bands = bands_needed()
    pairs = materialize(_candidates(_signatures(docs, bands), bands), f"{where}/pairs")
    ends = pairs.select(F.col("a").alias("paragraph")).union(pairs.select("b")).distinct()
    # one place of each paragraph, chosen before the join: some stand in very many texts
    places = paragraphs.groupBy("paragraph").agg(F.min(F.struct("doc_id", "start", "n_words")).alias("place"))
    wanted = materialize(places.join(ends, "paragraph").select("place.*", "paragraph"), f"{where}/wanted")
    sets = materialize(_shingle_sets(docs, wanted), f"{where}/sets")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(sets.select(F.col("paragraph").alias("a"), F.col("tokens").alias("tokens_a")), "a")
            .join(sets.select(F.col("paragraph").alias("b"), F.col("tokens").alias("tokens_b")), "b")
            .where(shared >= F.lit(SIMILARITY) * (F.size("tokens_a") + F.size("tokens_b") - shared) - F.lit(1e-9))
            .select("a", "b"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage of ``docs`` (doc_id, text) that other documents repeat.

    Returns doc_id, start and n_words (the passage's place, in words), first_doc_id
    (the smallest doc_id among those that hold a part of it) and removed (whether
    another document keeps it). Passages under ``min_words`` words, NULL,
    empty and blank texts, and rows without a doc_id are left out; rows that
    repeat a doc_id are one document. An empty table gives an empty result.
    """
    where = fresh_location(docs.sparkSession, "passages")
    paragraphs = materialize(cut(docs), f"{where}/paragraphs")
    links = materialize(near_copies(docs, paragraphs, where), f"{where}/links")
    clusters = materialize(connected_components(links, f"{where}/components"), f"{where}/clusters")
    placed = paragraphs.join(clusters, paragraphs["paragraph"] == clusters["id"], "left").select(
        "doc_id", "start", "n_words", F.coalesce("component_id", "paragraph").alias("cluster"))
    repeated = materialize(
        placed.groupBy("cluster").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where(F.col("first_doc_id") < F.col("last")).select(F.col("cluster").alias("of"), "first_doc_id"),
        f"{where}/repeated")
    found = placed.join(repeated, placed["cluster"] == repeated["of"]).select(
        "doc_id", "start", "n_words", "first_doc_id", (F.col("doc_id") > F.col("first_doc_id")).alias("removed")).distinct()
    in_doc = Window.partitionBy("doc_id", "removed").orderBy("start")
    gap = F.coalesce(F.lag(F.col("start") + F.col("n_words")).over(in_doc) != F.col("start"), F.lit(True))
    runs = found.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_doc))
    return (runs.groupBy("doc_id", "removed", "run")
            .agg(F.min("start").alias("start"), F.sum("n_words").alias("n_words"), F.min("first_doc_id").alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).select("doc_id", "start", "n_words", "first_doc_id", "removed"))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the same rows and columns, and texts without the passages that another document keeps."""
    @F.pandas_udf("string")
    def rest(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def keep(text, spans):
            if text is None or spans is None:
                return text
            places = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
            kept, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append(text[at:places[span["start"]]])
                at = places[span["start"] + span["n_words"]]
            return "".join(kept) + text[at:]
        return pd.Series([keep(t, g) for t, g in zip(texts, gone)], dtype=object)

    gone = materialize(
        repeated_passages(docs, min_words).where("removed").groupBy(F.col("doc_id").alias("__of"))
        .agg(F.collect_list(F.struct("start", "n_words")).alias("__gone")), fresh_location(docs.sparkSession, "gone"))
    return docs.join(gone, F.col("doc_id") == F.col("__of"), "left").select(
        *[rest("text", "__gone").alias(c) if c == "text" else docs[c] for c in docs.columns])


def documents_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that repeats across documents of the ``documents`` table."""
    return repeated_passages(read(spark, base_dir, "documents"))
