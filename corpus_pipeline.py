"""From raw documents to training ids: the corpus operators, one after the other.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last keep the
columns of ``documents``; columns that a stage does not know pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinderlens.llm.mixing import mix, mixing_plan
from kinderlens.llm.near_duplicates import near_duplicates
from kinderlens.llm.personal_data import find_personal_data, mask_personal_data
from kinderlens.llm.quality import assess_quality
from kinderlens.llm.sentence_pieces import encode_and_restore
from kinderlens.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return assess_quality(docs, docs.columns).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share 80 % or more of their shingles.
    Documents without an id all stay; a row that occurs several times stays once. Rows that repeat an
    id are judged by their own text."""
    kept = stored(near_duplicates(docs, percent=80).where("kept and doc_id is not null").select("doc_id", "text_hash"), "kept-documents")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    # the texts are shuffled once, by the keys that both steps need
    chosen = keyed.join(kept.hint("merge"), ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return chosen.unionByName(keyed.where("doc_id is null")).select("row.*")


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by its kind in brackets."""
    masked = find_personal_data(docs, docs.columns).select("row", mask_personal_data().alias("masked"))
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("masked")), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their shares of the mix, none more than three times."""
    mixed = mix(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"), mixing_plan(docs, (5, 2, 1), max_epochs=3))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids to train on, and whether they decode to the document's text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_restore(docs, model, ["doc_id", "source"])


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
