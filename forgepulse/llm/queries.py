"""The operators applied to whole tables of a corpus folder.

A folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet. Each function takes the session and
the folder, reads every row, and returns identifiers with figures or checksums that make a result
comparable without its texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm import (decontamination, html_text, licenses, mixing, near_duplicates, packing, periodic_runs,
                            personal_data, quality, repeated_passages, repetition, token_counts, whitening)
from forgepulse.sources import sinks


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures of every document and whether the rules keep it."""
    return repetition.repetition_rules(texts(spark, folder)).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(texts(spark, folder), vocabulary("word_bpe_49k.json"), 2048)
    return packing.pack(pieces, 2048)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(texts(spark, folder), vocabulary("byte_bpe_50k.json")).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and labels of every document."""
    return licenses.license_labels(texts(spark, folder)).drop("text")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(texts(spark, folder), keep=["doc_id"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the benchmark items cover."""
    found = decontamination.contamination(texts(spark, folder), table(spark, folder, "benchmark"))
    return found.drop("text", "hit_words")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def quality_model(spark: SparkSession, folder: str) -> quality.NeighbourVote:
    """Fitted on labelled documents but for a fifth by checksum of the id, which stays held out."""
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    return quality.fit_quality(quality.labelled_sample(texts(spark, folder), labels))


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, and whether its label was held out from learning."""
    scored = quality.quality_scores(texts(spark, folder), quality_model(spark, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(texts(spark, folder)).drop("text")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a checksum of the rest."""
    return repeated_passages.remove_repeats(texts(spark, folder), digest=True).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    Sources in the order of their names weigh 3, 1, 2, 3, 1, 2 and so on; none is taken more than twice.
    """
    sized = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    sized = sinks.materialize(sized, spark, sinks.fresh_location(spark, "source_mix/sizes"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1)
    weights = sized.select("source").distinct().select("source", weight.alias("weight"))
    return mixing.mix_sources(sized, weights).drop("source")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading components of the distinct embeddings' covariance.

    Entries count in steps of 1/256, so that equal vectors can be told and sums are exact. ``deviation``
    is null where it exceeds 64 bits.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = whitening.usable(table(spark, folder, "embeddings"), "embedding").select("vec_id", steps.alias("x"))
    distinct = sinks.materialize(rows.select("x").distinct(), spark, sinks.fresh_location(spark, "whitening/distinct"))
    model = whitening.fit_whitening(distinct, "x")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    n = F.lit(model.count).cast("bigint")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    placed = whitening.whiten(rows, "x", model).withColumn("deviation", deviation)
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most repeats, and checksums of
    all runs and of the text without the repeats."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                                                    r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
