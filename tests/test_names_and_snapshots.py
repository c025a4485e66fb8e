"""Tag names in other scripts, folder exports read as streams, and one snapshot per report refresh."""

import os

import pytest
from engagekit.network import Network
from engagekit.operators import tags
from engagekit.sources.contracts import LIKES
from engagekit.sources.store import CommitConflict, VersionedStore
from engagekit.streaming.jobs import stream_table


def test_tag_names_are_lower_cased_character_by_character(spark):
    names = ["ΟΔΟΣ", "İZMIR", "Sunset😀", "other"]
    net = Network(spark, tags=spark.createDataFrame([(i, n, None) for i, n in enumerate(names)],
                                                    "id bigint, tag_name string, created_at timestamp_ntz"))
    known = spark.createDataFrame([("οδοσ", "street"), ("izmir", "city"), ("SUNSET😀", "sky"), ("οδος", "wrong")],
                                  "tag_name string, tag_category string")
    got = {r.tag_name: r.tag_category for r in tags.categorize_tags(net, known).collect()}
    assert got == {"ΟΔΟΣ": "street", "İZMIR": "city", "Sunset😀": "sky", "other": None}


def test_streams_read_folder_exports_by_path_and_by_url(spark, scratch):
    rows = spark.range(50).selectExpr("id AS user_id", "id AS photo_id", "CAST(NULL AS timestamp_ntz) AS created_at")
    rows.repartition(3).write.parquet(f"{scratch}/likes.parquet")
    for number, source in enumerate((f"{scratch}/likes.parquet", f"file://{scratch}/likes.parquet")):
        query = (stream_table(spark, source, LIKES).writeStream.format("parquet").trigger(availableNow=True)
                 .option("checkpointLocation", f"{scratch}/state{number}").start(f"{scratch}/out{number}"))
        query.awaitTermination()
        assert spark.read.parquet(f"{scratch}/out{number}").count() == 50


def test_opened_tables_keep_their_files(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/follows")
    net = Network(spark, follows=lambda: spark.read.parquet(f"{scratch}/follows"))
    net.open_all()
    spark.range(5).write.mode("append").parquet(f"{scratch}/follows")
    assert net.follows.count() == 5


def test_a_version_is_committed_once(spark, scratch):
    """Of two runs that update the same version, the second fails and leaves no trace."""
    one, two = VersionedStore(spark, scratch), VersionedStore(spark, scratch)
    one.commit({"a": spark.range(3), "b": spark.range(4)})
    base = two.head()
    one.commit({"a": spark.range(5)}, "first", base)
    with pytest.raises(CommitConflict):
        two.commit({"a": spark.range(6)}, "second", base)
    assert two.state("first") == (2, True) and two.state("second") == (2, False)
    assert two.table("a").count() == 5 and two.table("b").count() == 4 and two.table("a", 1).count() == 3
    assert len(os.listdir(f"{scratch}/data")) == 2
