"""Ingest raw exports into stored typed tables, and append conforming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.contracts import ALL_TABLES, CONTRACTS, TableContract
from engagekit.sources.loader import SchemaMismatch, load_table, table_path
from engagekit.sources.store import run_all


def ingest_raw_tables(spark: SparkSession, source_dir: str, out_root: str,
                      fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Read the eight raw exports under their declared schemas and store one table each.

    Every schema is checked before anything is written, so a source with a
    missing or unreadable column fails the job and leaves no table behind.
    Rows are kept exactly as delivered. Row counts are observed while the
    tables are written (no second scan), by ``parallel`` concurrent jobs.
    Returns (table_name, row_count).
    """
    frames = {c.name: load_table(spark, table_path(source_dir, c.name), c, fmt) for c in ALL_TABLES}
    counts = {}

    def store(name: str) -> None:
        seen = Observation(f"ingest_{name}")
        frames[name].observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{out_root.rstrip('/')}/{name}")
        counts[name] = int(seen.get["rows"])

    run_all(store, list(frames), parallel)
    return spark.createDataFrame([(n, counts[n]) for n in frames], "table_name string, row_count bigint")


def check_batch(df: DataFrame, contract: TableContract) -> DataFrame:
    """The batch's declared columns, matched by name; refuse a missing or mistyped column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, declared in contract.columns:
        if name not in fields:
            raise SchemaMismatch(f"{contract.name}: batch lacks column {name!r}")
        if fields[name] != declared:
            raise SchemaMismatch(f"{contract.name}.{name}: batch has {fields[name].simpleString()}, "
                                 f"declared {declared.simpleString()}")
    return df.select(*contract.column_names)


def append_table(df: DataFrame, target_path: str, contract: TableContract | str) -> None:
    """Append a conforming batch to a stored Parquet table.

    The batch is checked before writing; Spark's commit protocol publishes the
    new files only when the whole write succeeds, so a refused or failed batch
    leaves the stored table as it was. Repeats are kept.
    """
    if isinstance(contract, str):
        contract = CONTRACTS[contract]
    check_batch(df, contract).write.mode("append").parquet(target_path)


INGEST_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{c.name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {c.name}"
    for c in ALL_TABLES)
