"""Typed loading of raw exports.

``load_table`` reads one export into its declared schema: declared columns
only, in declared order, ids as bigint, times as microsecond TIMESTAMP_NTZ.
The check is made on the file schema (Parquet footers), before any data is
scanned, so a wrong file fails fast and never loads as a column of nulls.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.sources.contracts import CONTRACTS, TableContract

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_TIMES = (T.TimestampNTZType, T.TimestampType)


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds one of an unreadable type."""


def _readable(source: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(source, _INTEGRAL)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(source, _TIMES)
    return type(source) is type(declared)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Project a frame onto the contract's columns, or raise SchemaMismatch."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, declared in contract.columns:
        candidates = (name,) + contract.aliases.get(name, ())
        source = next((c for c in candidates if c in fields), None)
        if source is None:
            raise SchemaMismatch(f"{contract.name}: missing column {name!r}")
        if not _readable(fields[source], declared):
            raise SchemaMismatch(
                f"{contract.name}.{source}: {fields[source].simpleString()} "
                f"cannot be read as {declared.simpleString()}")
        col = F.col(source)
        if fields[source] != declared:
            col = col.cast(declared)
        out.append(col.alias(name))
    return df.select(*out)


def _read_csv(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    # texts may hold line breaks, so a file is read by one task: split large exports into several files
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    present = set(raw.columns)
    projected = []
    for name, declared in contract.columns:
        candidates = (name,) + contract.aliases.get(name, ())
        source = next((c for c in candidates if c in present), None)
        if source is None:
            raise SchemaMismatch(f"{contract.name}: missing column {name!r}")
        projected.append((source, name, declared))
    typed = raw.select(*[F.col(s).try_cast(d).alias(n) for s, n, d in projected])
    bad = raw.select(*[
        F.count_if(F.col(s).isNotNull() & F.col(s).try_cast(d).isNull()).alias(n)
        for s, n, d in projected]).first()
    failures = {k: v for k, v in bad.asDict().items() if v}
    if failures:
        raise SchemaMismatch(f"{contract.name}: values not readable as declared: {failures}")
    return typed


def load_table(spark: SparkSession, path: str, contract: TableContract | str,
               fmt: str = "parquet") -> DataFrame:
    """Read one export under its declared schema; every row is kept as delivered."""
    if isinstance(contract, str):
        contract = CONTRACTS[contract]
    if fmt == "csv":
        return _read_csv(spark, path, contract)
    try:
        raw = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise
        raise SchemaMismatch(f"{contract.name}: file schema cannot be read: {err}") from err
    return conform(raw, contract)


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a folder of exports (``name.parquet`` or ``name``)."""
    with_suffix, plain = os.path.join(base_dir, f"{name}.parquet"), os.path.join(base_dir, name)
    # a path that isn't on the local disk may be on Spark's default storage, where exports have the suffix
    return plain if os.path.exists(plain) and not os.path.exists(with_suffix) else with_suffix


LOAD_TABLE_SQL = "SELECT id, image_url, user_id, created_dat AS created_at FROM photos"
