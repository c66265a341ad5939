"""The text jobs with their production settings, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glissade.llm import (
    host_reputation, license_digests, line_quality, main_text, nearest_vectors, packing, phrase_mining, quality_rules, simhash,
    source_divergence, source_mixture, toxic_segments,
)
from glissade.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
# Training schedules that average 3, 1 and 2: sources take them in turn, in code point order.
SCHEDULES = (((0, 4), (1, 2)), ((0, 0.5), (1, 1.5)), ((0, 2), (1, 2)))
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def schedules_in_turn(sources: list[str | None]) -> list[source_mixture.Schedule]:
    return [SCHEDULES[i % len(SCHEDULES)] for i in range(len(sources))]


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts of the labelled documents, dealt by the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def trusted_documents(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 AND toxic = 0")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good; a quarter of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = line_quality.fit_line_model(docs, labels.where(~in_fold(4, 2)))
    scored = line_quality.score_quality(docs, model)
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "bad_share")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences and licence notices in all documents."""
    return license_digests.find_licenses(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    labels = read_table(spark, folder, "labels")
    return quality_rules.judge_quality(read_table(spark, folder, "documents"), trusted_documents(labels))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked. A page's URL ends in the number of its document, whose labels are the page's outcome."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"://[^?#]*/(\d{1,18})(?:[/.?#]|$)", 1)
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").cast("string").alias("number"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    outcomes = pages.withColumn("number", number).join(labels, "number").select("url", "good")
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training run takes, and when, in order of first use."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    planned = source_mixture.plan_mixture(docs, schedules_in_turn).select("doc_id", "mix.*")
    rows = planned.select("doc_id", "size", "source_size", "target", "taken", F.col("passes.position").alias("positions"))
    return rows.orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, and its toxic passages; a third of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxic_segments.fit_toxic_model(docs, labels.where(~in_fold(3, 1)))
    scored = toxic_segments.score_toxicity(docs, model)
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrase_mining.find_phrases(read_table(spark, folder, "documents").select("lang", "text"))


def compared_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources, and which terms set it apart."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents").select("lang", "source", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
