"""Benchmark decontamination with a broadcast hash set of normalised n-grams, in SQL functions only.

Texts are lower-cased (A-Z) and cut into words. Every window of 13 consecutive words of a benchmark
item is an n-gram; an item of fewer words is a single shorter one. The texts' windows are hashed and
looked up in the set of n-gram hashes. Hits are then verified word by word in the texts that have
any, which also gives the words each hit covers.

Texts meet their hits through a key of their content, so repeated rows get equal results and null or
repeated ids do no harm. A null or empty text or item has no words and no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import text_key
from forgepulse.sources import sinks

WINDOW = 13
#: Characters between words: ASCII but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Distinct n-grams up to which the hash set is broadcast (16 bytes each); beyond it, the planner
#: joins by shuffle.
BROADCAST_GRAMS = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), GAP), "")


def windows(of: Column, size: Column) -> Column:
    """Hashes of all windows of ``size`` words, by start. None if there are fewer words."""
    return F.when(F.size(of) >= size, F.transform(
        F.sequence(F.lit(1), F.size(of) - size + 1), lambda i: F.xxhash64(F.slice(of, i, size))))


def ngrams(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct n-grams of the benchmark: ``item``, ``size``, ``hash`` and the words as ``gram``."""
    of = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("w"))
    size = F.least(F.size("w"), F.lit(window))
    grams = of.where(F.size("w") > 0).select("item", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("gram"))
    return grams.select("item", "size", F.xxhash64("gram").alias("hash"), "gram").distinct()


def benchmark_hits(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """A row per distinct text that holds an n-gram: its ``key``, the ``items`` found and the
    indices of the ``hit`` words, both sorted."""
    spark = df.sparkSession
    grams = sinks.materialize(ngrams(benchmark, window=window), spark, sinks.fresh_location(spark, "ngrams"))
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]  # 13 at most
    if not sizes:
        return df.limit(0).select(text_key(text).alias("key"), F.array().cast("array<string>").alias("items"),
                                  F.array().cast("array<int>").alias("hit"))
    hashes = grams.select("size", "hash").distinct()
    if grams.count() <= BROADCAST_GRAMS:
        hashes = F.broadcast(hashes)
    texts = df.select(F.col(f"`{text}`").alias("text"))
    scanned = texts.select(text_key("text").alias("key"), words(F.col("text")).alias("w")).select(
        "key", F.explode(F.array(*[F.struct(F.lit(n).alias("size"), windows(F.col("w"), F.lit(n)).alias("hashes"))
                                   for n in sorted(sizes)])).alias("s"))
    found = (scanned.select("key", F.col("s.size").alias("size"), F.posexplode("s.hashes").alias("at", "hash"))
             .join(hashes, ["size", "hash"], "left_semi").distinct())
    # Only texts with hits are cut into words again, to compare the words themselves.
    starts = found.groupBy("key").agg(F.collect_list(F.struct("at", "size", "hash")).alias("found"))
    held = (texts.select(text_key("text").alias("key"), "text").join(starts, "key")
            .groupBy("key").agg(F.first("text").alias("text"), F.first("found").alias("found"))
            .select("key", words(F.col("text")).alias("w"), "found"))
    verified = (held.select("key", F.explode(F.transform("found", lambda f: F.struct(
        f["at"].alias("at"), f["size"].alias("size"), f["hash"].alias("hash"),
        F.slice("w", f["at"] + 1, f["size"]).alias("gram")))).alias("f"))
        .select("key", "f.*").join(grams, ["size", "hash", "gram"]))
    return verified.groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(
            F.sequence(F.col("at"), F.col("at") + F.col("size") - 1))))).alias("hit"))


def contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                  one_in: int = 20) -> DataFrame:
    """``df`` with the words of each text that benchmark n-grams cover, the items, and a verdict.

    one_in: a text counts as contaminated from one hit word in so many.
    """
    new = {"n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_words"}
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in new])
    hits = benchmark_hits(rows, benchmark, text, window)
    return (rows.withColumn("_key", text_key(text))
            .withColumn("n_words", F.regexp_count(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), F.lit(WORD))
                        .cast("long"))
            .join(hits.withColumnRenamed("key", "_key"), "_key", "left")
            .withColumn("hit_words", F.coalesce("hit", F.array().cast("array<int>")))
            .withColumn("n_hit", F.size("hit_words").cast("long"))
            .withColumn("n_items", F.coalesce(F.size("items"), F.lit(0)).cast("long"))
            .withColumn("items_sha256", F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
            .drop("_key", "hit", "items"))


def remove_hits(df: DataFrame, text: str = "text") -> DataFrame:
    """The text without its ``hit_words`` and what stands before them; other text stays as it is."""
    pieces = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"(?:{GAP})?{WORD}|{GAP}"), F.lit(0))
    kept = F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("hit_words", i)), "")
    return df.withColumn(text, F.when(F.size("hit_words") > 0, kept).otherwise(F.col(f"`{text}`")))
