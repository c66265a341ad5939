"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is written as Parquet and read again as
the next stage's documents. All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.llm import packing, quality_rules, simhash, source_mixture, toxic_segments
from glissade.llm.queries import schedules_in_turn, tokenizer_file, trusted_documents
from glissade.session import scratch_folder
from glissade.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not toxic, by word odds learned from the labelled ones."""
    return toxic_segments.keep_civil(docs, toxic_segments.fit_toxic_model(docs, read_table(spark, tables, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and read like the trusted ones."""
    return quality_rules.keep_good(docs, trusted_documents(read_table(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in training order, as often as the sources' schedules ask for them."""
    mixed = source_mixture.mix_documents(docs, schedules_in_turn)
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their token ids, sequence and offset. Sequences follow the documents' training order."""
    pieces = packing.pack_documents(docs, tokenizer_file(), schedules=schedules_in_turn)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the documents in the tables folder; the last one's result is returned."""
    docs, folder = read_table(spark, tables, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
