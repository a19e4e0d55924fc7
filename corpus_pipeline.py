"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept, and the corpus folder, and
returns a DataFrame, which is written as Parquet before the next stage reads it. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm import decontamination, near_duplicates, packing, personal_data, quality, queries
from forgepulse.sources import sinks


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = quality.quality_scores(docs, queries.quality_model(spark, folder))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: that of the least id."""
    return near_duplicates.first_of_class(near_duplicates.near_duplicates(docs)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    found = decontamination.contamination(docs, queries.table(spark, folder, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(personal_data.personal_data(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens placed in sequences of 2048."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), queries.vocabulary("word_bpe_49k.json"), 2048)
    return packing.pack(pieces, 2048)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = sinks.materialize(stage(spark, docs, folder), spark, sinks.fresh_location(spark, f"corpus/{name}"))
    return docs
