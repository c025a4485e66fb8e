"""Row-level ingestion steps: load-time defaults and consecutive surrogate ids."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions.ranking import number_rows
from engagekit.sources.contracts import CONTRACTS, TableContract


def apply_defaults(df: DataFrame, contract: TableContract | str, load_time: dt.datetime) -> DataFrame:
    """Give a batch lacking its time column one load time for every row.

    When the column exists its values, NULLs included, pass through unchanged.
    Columns come out in declared order.
    """
    if isinstance(contract, str):
        contract = CONTRACTS[contract]
    out = df
    time_col = contract.time_column
    if time_col and time_col not in df.columns:
        out = out.withColumn(time_col, F.lit(load_time).cast("timestamp_ntz"))
    return out.select(*contract.column_names)


def assign_ids(df: DataFrame, order_by: Sequence[Column], id_col: str = "new_id",
               start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add consecutive ids start, start+1, ... in the given order, with no gaps.

    Numbering is distributed (``number_rows``): range partitions on the
    order, per-partition positions and broadcast partition offsets. Rows
    equal in every order column take consecutive ids.
    """
    return number_rows(df, order_by, id_col, start, partitions)


ASSIGN_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, id ASC) AS BIGINT) AS new_id,
       id, comment_text, user_id, photo_id, created_at
FROM comments
"""
