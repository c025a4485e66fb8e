"""Publish curated tables: the cleaning rule applied to every source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from engagekit.network import Network
from engagekit.operators.quality import clean_table
from engagekit.sources.contracts import SOURCE_TABLES
from engagekit.sources.store import VersionedStore, run_all


def clean_tables_publish(net: Network, out_root: str, parallel: int = 4) -> DataFrame:
    """Clean each of the seven source tables and commit it under ``out_root/<table>``.

    Rows missing a required value are dropped and one row per primary key is
    kept (earliest time, then smallest other values). Running it on its own
    output changes nothing. Tables are published by ``parallel``
    concurrent jobs. Returns (table_name, rows_in, rows_out).
    """
    counts = {}

    def publish_one(contract) -> None:
        # counted apart: an observation below a shuffle counts rows again when a lost task is rerun
        source, rows_out = getattr(net, contract.name), Observation(f"out_{contract.name}")
        cleaned = clean_table(source, contract).observe(rows_out, F.count(F.lit(1)).alias("n"))
        VersionedStore(net.spark, f"{out_root.rstrip('/')}/{contract.name}").commit({contract.name: cleaned})
        counts[contract.name] = (source.count(), int(rows_out.get["n"]))

    run_all(publish_one, list(SOURCE_TABLES), parallel)
    counts = [(name, *counts[name]) for name in (c.name for c in SOURCE_TABLES)]
    return net.spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def published_table(net: Network, out_root: str, name: str) -> DataFrame:
    """The current curated version of one table."""
    return VersionedStore(net.spark, f"{out_root.rstrip('/')}/{name}").table(name)


def _clean_sql(contract) -> str:
    source = contract.name
    cols = contract.column_names
    select = ", ".join("created_dat AS created_at" if (c == "created_at" and source == "photos") else c
                       for c in cols)
    required = " AND ".join(f"{c} IS NOT NULL" for c in contract.required) or "TRUE"
    rest = [c for c in cols if c not in contract.key]
    order = []
    if contract.time_column in rest:
        order.append(f"{contract.time_column} ASC NULLS LAST")
    order += [f"{c} ASC" for c in rest]
    order_sql = ", ".join(order) or "1"
    return (f"SELECT '{source}' AS table_name, (SELECT count(*) FROM {source}) AS rows_in, count(*) AS rows_out "
            f"FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(contract.key)} ORDER BY {order_sql}) "
            f"AS rn FROM (SELECT {select} FROM {source} WHERE {required})) "
            f"WHERE rn = 1")


CLEAN_TABLES_PUBLISH_SQL = " UNION ALL ".join(_clean_sql(c) for c in SOURCE_TABLES)
