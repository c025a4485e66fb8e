"""Exports of account data equal the reference SQL, one folder per account."""

import os

import pytest
from pyspark.sql import functions as F

from engagekit.network import load_network
from engagekit.plans import export
from engagekit.sources.contracts import COMMENTS
from engagekit.sources.loader import load_table
from tests.fixtures import day, six_user_network
from tests.support import assert_same_rows, data_dir, duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exports_match_reference_sql(spark, scratch, name):
    net, con = load_network(spark, data_dir(name)), duck(data_dir(name))
    requested = net.users.where(F.col("id") % 50 == 3).select("id")
    con.execute("CREATE VIEW requested AS SELECT id FROM users WHERE id % 50 = 3")
    got = rows_of(export.export_account_data(net, requested, f"{scratch}/exports"))
    assert_same_rows(got, sql_rows(con, export.EXPORT_ACCOUNT_DATA_SQL), name)
    folders = {f for f in os.listdir(f"{scratch}/exports") if f.startswith("user_id=")}
    assert folders == {f"user_id={r[0]}" for r in got}


def test_an_export_holds_everything_about_the_account(spark):
    net = six_user_network(spark)
    got = {tuple(r)[1:4] for r in export.account_records(net, spark.createDataFrame([(3,), (3,), (99,)], "id bigint")).collect()}
    assert got == {("account", 3, None), ("post", 13, 13), ("tag", 4, 13), ("comment", 3, 10), ("like", 10, 10), ("follow", 2, None)}


def test_csv_texts_may_have_line_breaks(spark, scratch):
    rows = [(1, "two\nlines, and a comma", 1, 1, day(2020, 1)), (2, "one", 1, 1, day(2020, 1))]  # made-up comments
    comments = spark.createDataFrame(rows, COMMENTS.schema)
    comments.write.option("header", True).csv(f"{scratch}/comments")
    assert sorted(rows_of(load_table(spark, f"{scratch}/comments", "comments", fmt="csv"))) == rows


def test_many_small_exports_are_written_by_several_tasks(spark, scratch):
    users = spark.range(450).select("id", F.lit("name").alias("username"), F.lit(day(2020, 1)).alias("created_at"))
    got = export.export_account_data(six_user_network(spark).with_tables(users=users), users.select("id"), f"{scratch}/exports")
    assert got.where("record_type = 'account'").count() == 450
    files = [f for _, _, names in os.walk(f"{scratch}/exports") for f in names if f.startswith("part-")]
    assert len(files) == 450 and len({f.split("-")[1] for f in files}) == 3
