"""Loading the source tables so that every declared constraint and reference holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.quality import clean_table
from engagekit.sources.contracts import CONTRACTS, REFERENCES, TableContract
from engagekit.sources.store import materialize

RULES = ("null_value", "too_long", "repeated_key", "repeated_name", "missing_parent")
PARENTS_FIRST = ("users", "photos", "tags", "comments", "likes", "follows", "photo_tags")


def _load(rows: DataFrame, contract: TableContract, parents: dict[str, DataFrame], where: str) -> tuple[DataFrame, DataFrame]:
    """The valid rows and the rejected ones (with ``rule``) of one table, both stored under ``where``."""
    empty = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in contract.required])
    long = reduce(lambda a, b: a | b, [F.char_length(c) > n for c, n in contract.max_length], F.lit(False))
    rule = F.when(empty, "null_value").when(F.coalesce(long, F.lit(False)), "too_long")
    checked = rows.select(*contract.column_names).withColumn("rule", rule)
    sound = checked.where(F.col("rule").isNull()).drop("rule")
    key, columns = list(contract.key), contract.column_names
    counted = materialize(clean_table(sound, contract, count_as="__copies"), f"{where}/one-per-key/{contract.name}")
    kept = counted.drop("__copies")
    # rows that repeat a key are few: stored, they are joined without moving the others
    repeated = materialize(counted.where("__copies > 1").select(*columns), f"{where}/repeated/{contract.name}")
    copies = sound.join(repeated.select(*key), key, "left_semi").select(*columns)
    rejected = [checked.where(F.col("rule").isNotNull()),
                copies.exceptAll(repeated).withColumn("rule", F.lit("repeated_key"))]

    judged = kept.withColumn("rule", F.lit(None).cast("string"))
    for column in contract.unique:
        first = kept.groupBy(F.col(column).alias("__name")).agg(F.min(contract.key[0]).alias("__first"))
        judged = judged.join(first, F.col(column) == F.col("__name")).withColumn(
            "rule", F.when(F.col(contract.key[0]) != F.col("__first"), "repeated_name")).drop("__name", "__first")
    for ref in (r for r in REFERENCES if r.table == contract.name):
        known = parents[ref.parent].select(F.col(ref.parent_column).alias("__parent"))
        missing = materialize(kept.select(F.col(ref.column).alias("__parent")).distinct().join(known, "__parent", "left_anti"),
                              f"{where}/missing/{contract.name}.{ref.column}")
        judged = judged.join(missing, F.col(ref.column) == F.col("__parent"), "left").withColumn(
            "rule", F.coalesce("rule", F.when(F.col("__parent").isNotNull(), "missing_parent"))).drop("__parent")
    valid = materialize(judged.where(F.col("rule").isNull()).drop("rule"), f"{where}/valid/{contract.name}")
    rejected.append(judged.where(F.col("rule").isNotNull()))
    return valid, materialize(reduce(DataFrame.unionByName, rejected), f"{where}/rejected/{contract.name}")


def load_valid_tables(net: Network, out_root: str) -> DataFrame:
    """Store the valid rows of the seven source tables under ``out_root/valid`` and the others under ``out_root/rejected``.

    A row is rejected for the first of ``RULES`` that it breaks, which stands
    in its ``rule`` column; later rules see only the rows left. Tables are
    loaded parents first, so a rejected account takes its posts along, and
    these their comments, likes and tags. Values are never altered.

    Returns table_name, rows_in, rows_loaded and the rows rejected for each rule.
    """
    valid, report = {}, []
    for name in PARENTS_FIRST:
        valid[name], rejected = _load(net.table(name), CONTRACTS[name], valid, out_root.rstrip("/"))
        broken = {r["rule"]: r["count"] for r in rejected.groupBy("rule").count().collect()}
        report.append((name, net.table(name).count(), valid[name].count(), *[broken.get(rule, 0) for rule in RULES]))
    return net.spark.createDataFrame(report, ", ".join(
        ["table_name string", *[f"{c} bigint" for c in ("rows_in", "rows_loaded", *RULES)]]))
