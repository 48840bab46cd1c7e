"""From a raw corpus to packed training sequences: filter, deduplicate, mix and pack."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import exact_dedup, mixing, near_dedup, packing, quality
from panelcast.llm.texts import read_table, tokenizer_dir
from panelcast.sources.store import store_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources_equally(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, f"{tokenizer_dir()}/word_bpe_49k.json")


#: Each stage reads what the one before it wrote.
STAGES = [
    ("quality rules", keep_good_documents),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_similar_texts),
    ("source mixing", mix_sources_equally),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents that the stages keep.

    Each stage's result is stored as Parquet in a new folder of the table store, so
    no stage runs again when a later one reads its input twice or loses an executor.
    """
    folder = f"{store_root(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
