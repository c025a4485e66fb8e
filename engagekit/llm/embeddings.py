"""Near-duplicate embeddings: binary codes by iterative quantisation, found
through multi-index Hamming tables and confirmed on the original vectors.

A rotation of the principal components is learned so that the signs of the
rotated values, 64 bits, keep angles as well as they can; vectors of each size
have a rotation of their own. A table looks codes up by some of their bits and
finds all that differ in at most one of these. How many tables that takes
depends on the data: pairs exactly as far apart as a link allows are made from
a sample, and tables are added until they find nearly all of these. Keys grow
with the number of vectors, so that each finds about as many. The cosine of
the original vectors then decides.

Equal vectors with equal labels are one entry, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import read
from engagekit.operators.iterative import connected_components
from engagekit.session import fresh_location
from engagekit.sources.store import materialize

MIN_COSINE = 0.93
RECALL = 0.98  # share of the pairs just similar enough that the tables have to find
BITS = 64
MOST_TABLES = 32  # if more were needed, keys get shorter instead
TRAINING_SAMPLE = 20_000  # vectors, about, that rotations and tables are fitted on


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 30, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) such that ``(x - mean) @ projection > 0`` are the bits of a vector x.

    Alternates between the best codes for a rotation and the best rotation
    for the codes. With fewer dimensions than ``bits``, several rotations
    give the bits together. An empty sample leaves the rotation at random.
    """
    size = sample.shape[1]
    mean = sample.mean(axis=0) if len(sample) else np.zeros(size)
    centred = sample - mean
    if size > bits and len(sample) < 2:
        directions = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, bits)))[0]
    else:
        directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced, projections = centred @ directions, []
    for turn in range(math.ceil(bits / size)):
        rotation = np.linalg.qr(np.random.default_rng(seed + turn).normal(size=(reduced.shape[1],) * 2))[0]
        for _ in range(rounds if len(sample) else 0):
            codes = np.where(reduced @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(reduced.T @ codes)
            rotation = left @ right
        projections.append(directions @ rotation)
    return mean, np.hstack(projections)[:, :bits]


def _codes(units: np.ndarray, rotation: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    mean, projection = rotation
    return np.packbits((units - mean) @ projection > 0, axis=1, bitorder="little").view("<u8").ravel()


def _threshold_differences(units: np.ndarray, rotation: tuple[np.ndarray, np.ndarray], min_cosine: float) -> np.ndarray:
    """The bits in which vectors differ whose cosine is exactly ``min_cosine``.

    Each vector of the sample gets a partner, moved away from it in the
    direction in which two others differ.
    """
    draw = np.random.default_rng(1)
    away = units[draw.permutation(len(units))] - units[draw.permutation(len(units))]
    away += 1e-6 * draw.normal(size=away.shape)  # of equal vectors, any direction will do
    away -= (away * units).sum(axis=1, keepdims=True) * units
    length = np.linalg.norm(away, axis=1, keepdims=True)
    away = np.divide(away, length, out=np.zeros_like(away), where=length > 0)
    partners = min_cosine * units + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * away
    return _codes(units, rotation) ^ _codes(_unit(partners), rotation)


def choose_tables(differences: np.ndarray, vectors: int, recall: float = RECALL) -> list[int]:
    """Masks of the bits that each table looks up, for this many ``vectors``.

    Keys have at least 13 bits and one more each time the vectors double
    beyond half a million. Bits are dealt out in random order, each as often
    as the others.
    """
    size = min(32, max(13, math.ceil(math.log2(max(1, vectors))) - 6))
    while True:
        draw = np.random.default_rng(2)
        dealt, masks, found = [], [], np.zeros(len(differences), dtype=bool)
        while len(masks) < MOST_TABLES:
            if len(dealt) < size:
                dealt += [b for b in draw.permutation(BITS).tolist() if b not in dealt]
            mask, dealt = sum(1 << b for b in dealt[:size]), dealt[size:]
            masks.append(mask)
            found |= np.bitwise_count(differences & np.uint64(mask)) <= 1
            if found.mean() >= recall if len(found) else len(masks) * size >= BITS:
                return masks
        size -= 1


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision; 0 for vectors of different sizes."""
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    return F.when(F.size(a) == F.size(b), dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))).otherwise(0.0)


def _encode(classes: DataFrame, min_cosine: float, sample_size: int) -> tuple[DataFrame, list[int], int]:
    """(class_id, label, dimensions, code) of every class, the tables' masks, and the most bits that near codes differ in.

    All are fitted on about ``sample_size`` vectors. Sizes of which the sample
    has hardly any get a random rotation.
    """
    total = classes.count()
    rows = (classes.where(F.pmod(F.xxhash64("vector"), F.lit(max(1, total // sample_size))) == 0)
            .limit(2 * sample_size).select("vector").toPandas()["vector"])
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row), []).append(row)
    samples = {size: _unit(np.array(found, dtype=float)) for size, found in by_size.items()}
    rotations = {size: fit_rotation(units[:0] if len(units) < BITS else units) for size, units in samples.items()}
    differences = np.concatenate([np.zeros(0, dtype=np.uint64), *[
        _threshold_differences(units, rotations[size], min_cosine) for size, units in samples.items()]])

    @F.pandas_udf("bigint")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sizes, codes = batch.map(len).to_numpy(), np.zeros(len(batch), dtype=np.uint64)
            for size in np.unique(sizes):
                if size not in rotations:
                    rotations[size] = fit_rotation(np.zeros((0, size)))
                codes[sizes == size] = _codes(_unit(np.stack(batch[sizes == size]).astype(float)), rotations[size])
            yield pd.Series(codes.view(np.int64))

    coded = classes.select("class_id", "label", F.size("vector").alias("dimensions"), code("vector").alias("code"))
    return coded, choose_tables(differences, total), int(np.bitwise_count(differences).max(initial=0))


def _candidates(codes: DataFrame, masks: list[int], most_apart: int) -> DataFrame:
    """Pairs (a, b) of classes with near codes, each once, whatever the number of tables it is found in.

    Codes are small when stored but repeated for every table and key, so both
    sides are always shuffled, never broadcast.
    """
    keys = [F.col("code").bitwiseAND(F.lit(_signed(mask))) for mask in masks]
    stored = codes.select(F.col("class_id").alias("b"), F.col("label").alias("label_b"), F.col("code").alias("code_b"),
                          F.col("dimensions").alias("dimensions_b"), F.posexplode(F.array(*keys)).alias("table_b", "key_b"))
    # every key and its one-bit neighbours
    flips = F.array(*[F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << j)) for j in range(BITS) if mask >> j & 1])
                      for mask in masks])
    probes = (codes.select("class_id", "label", "dimensions", "code", F.posexplode(F.array(*keys)).alias("table", "key"))
              .select(F.col("class_id").alias("a"), "label", "dimensions", "code", "table", "key",
                      F.explode(F.get(flips, F.col("table"))).alias("flip"))
              .withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop("flip"))
    apart = F.col("code").bitwiseXOR(F.col("code_b"))
    found_in = F.coalesce(*[F.when(F.bit_count(apart.bitwiseAND(F.lit(_signed(mask)))) <= 1, F.lit(i))
                            for i, mask in enumerate(masks)])
    return probes.join(stored.hint("merge"), (F.col("label") == F.col("label_b")) & (F.col("table") == F.col("table_b"))
                       & (F.col("key") == F.col("key_b")) & (F.col("dimensions") == F.col("dimensions_b"))).where(
        (F.col("a") < F.col("b")) & (F.bit_count(apart) <= most_apart) & (found_in == F.col("table"))).select("a", "b")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample_size: int = TRAINING_SAMPLE) -> DataFrame:
    """Link vectors with equal labels and a cosine of at least ``min_cosine``.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable by links, itself
    included). Rows with a NULL label, and vectors that are NULL, empty,
    zero or have NULL or non-finite components, link with nothing. Repeated
    rows are linked like any other equal vectors. An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    where = fresh_location(spark, "embeddings")
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    classes = materialize(
        rows.where(F.col("label").isNotNull() & usable(F.col("vector"))).groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("class_id", F.monotonically_increasing_id()), f"{where}/classes")
    codes, masks, most_apart = _encode(classes, min_cosine, sample_size)
    pairs = materialize(_candidates(materialize(codes, f"{where}/codes"), masks, most_apart), f"{where}/pairs")
    one, two = (classes.select(F.col("class_id").alias(c), F.col("vector").alias(f"vector_{c}"),
                               F.col("copies").alias(f"copies_{c}")) for c in "ab")
    links = materialize(
        pairs.join(one, "a").join(two, "b").where(cosine(F.col("vector_a"), F.col("vector_b")) >= min_cosine)
        .select("a", "b", "copies_a", "copies_b"), f"{where}/links")
    linked = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n")).unionAll(
        links.select("b", "copies_a")).groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b"), f"{where}/components")
    placed = materialize(
        classes.join(linked, classes["class_id"] == linked["id"], "left").drop("id")
        .join(groups, F.col("class_id") == groups["id"], "left")
        .select("label", "vector", "first_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "class_id").alias("group")), f"{where}/placed")
    smallest = materialize(placed.groupBy("group").agg(F.min("first_id").alias("component_id")), f"{where}/smallest")
    known = materialize(placed.join(smallest, "group").select(
        F.col("label").alias("known_label"), F.col("vector").alias("known_vector"), "n_links", "component_id"),
        f"{where}/known")
    return rows.join(known, (F.col("label") == F.col("known_label")) & (F.col("vector") == F.col("known_vector")),
                     "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                                    F.coalesce("component_id", "vec_id").alias("component_id"))


def embeddings_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table; the first vector of each group is kept."""
    return near_duplicates(read(spark, base_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
