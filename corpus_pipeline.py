"""From raw documents to training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame
that has to be stored, as Parquet, and read again as the next stage's ``docs``:
a stage begins by deleting the intermediate tables of the stage before. All
but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import lines, mixing, packing, quality, simhash
from engagekit.llm.text import read
from engagekit.session import fresh_location, record_locations, remove_folder
from engagekit.sources.store import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_intermediate: list[str] = []  # folders that the latest stage reads its result from


def _stage(step: Stage) -> Stage:
    @wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _intermediate:
            remove_folder(spark, _intermediate.pop())
        with record_locations(_intermediate):
            return step(spark, docs, sf_dir)
    return run_step


@_stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good serve as the trusted ones."""
    return quality.good_documents(docs, quality.trusted_sample(read(spark, sf_dir, "labels")))


@_stage
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that repeat earlier ones."""
    return lines.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@_stage
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


@_stage
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


@_stage
def packing_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4,096 token ids: sequence_id, doc_ids, ids."""
    return packing.sequences(packing.stored_stream(docs, packing.default_tokenizer()))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    where = fresh_location(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{where}/stage{number}")
    return docs
