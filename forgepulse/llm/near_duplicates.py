"""Near-duplicate texts by improved consistent weighted sampling.

A text is a weighted set of shingles of five words. A shingle weighs its number of occurrences times
the mean inverse document frequency of its words, taken over all texts. Consistent weighted samples
agree between two texts with the probability of their weighted Jaccard similarity; samples in bands
make buckets in which similar texts meet. There, all texts are first compared exactly with one leader,
so a bucket of n similar texts costs n comparisons and not their square. What the leader leaves in
several classes is then compared across classes, in blocks of bounded size, through lists of the texts
that hold each shingle. Links of 0.8 and more are joined into classes.

Equal texts are one text until the end, however many copies there are. Null and empty texts are
equal and make one class. A text of fewer than five words is a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import text_key
from forgepulse.llm.components import components
from forgepulse.llm.word_hashes import MULTIPLIER, gram_hashes, scrambled, word_hashes
from forgepulse.sources import sinks

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 14, 4
#: Buckets of words whose document frequencies are counted together: a table of fixed size.
FREQUENCIES = 1 << 16
#: Shingles of a bucket that one task holds at most, twice.
BLOCK_BYTES = 16 << 20
#: Random numbers of the sampling come from tables of this many quantiles.
QUANTILES = 1 << 13


def word_weights(df: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency by hashed word, from 0 to 1, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(FREQUENCIES, np.int64), 0
        for batch in batches:
            for t in batch["text"]:
                total[np.unique(word_hashes(t) % FREQUENCIES).astype(np.int64)] += 1
            texts += len(batch)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.r_[-1, held], "n": np.r_[texts, total[held]]})

    counted = (df.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().astype("int64").set_index("bucket")["n"])
    texts = counted.pop(-1) if -1 in counted.index else 0
    held = np.zeros(FREQUENCIES)
    held[counted.index] = counted
    return (np.log((texts + 2) / (held + 1)) / np.log(texts + 2)).astype(np.float32).clip(0.01, 1)


def shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted, and their weights."""
    words = word_hashes(text)
    size = min(SHINGLE, len(words))
    if not size:
        return words, np.zeros(0, np.float32)
    grams = gram_hashes(words, size)
    sums = np.cumsum(np.r_[0, weights[(words % FREQUENCIES).astype(np.int64)].astype(np.float64)])
    worth = (sums[size:] - sums[:-size]) / size
    hashes, first, times = np.unique(grams, return_index=True, return_counts=True)
    return hashes, (times * worth[first]).astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the lesser weights over the sum of the greater ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(float(a[1].sum()) + float(b[1].sum()) - shared, 1e-12)


@lru_cache(maxsize=1)
def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution, and their logarithms."""
    x = np.linspace(0, 40, 400_001)
    below = 1 - (1 + x) * np.exp(-x)
    gamma = np.interp((np.arange(QUANTILES) + 0.5) / QUANTILES, below, x).astype(np.float32)
    return gamma, np.log(gamma)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """For each sample, a hash of the drawn shingle and of its quantised weight.

    With r and c from Gamma(2, 1) and u uniform per shingle and sample, t = floor(ln w / r + u), and
    the shingle of least ln c - r (t - u + 1) is drawn together with its t.
    """
    gamma, log_gamma = _quantiles()
    salts = scrambled(np.arange(1, samples + 1, dtype=np.uint64) * MULTIPLIER)
    least, drawn = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for at in range(0, len(hashes), 2048):
        part, log_weight = hashes[at:at + 2048], np.log(weights[at:at + 2048])
        bits = (part ^ salts[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> np.uint64(32)
        r = gamma[bits & np.uint64(QUANTILES - 1)]
        u = ((bits >> np.uint64(13)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        t = np.floor(log_weight / r + u)
        value = log_gamma[(bits >> np.uint64(29)) & np.uint64(QUANTILES - 1)] - r * (t - u + 1)
        best = value.argmin(axis=1)[:, None]
        lower = np.take_along_axis(value, best, 1)[:, 0]
        name = part[best[:, 0]] + np.take_along_axis(t, best, 1)[:, 0].astype(np.int64).view(np.uint64) * MULTIPLIER
        drawn = np.where(lower < least, name, drawn)
        least = np.minimum(least, lower)
    return drawn


def _distinct_texts(df: DataFrame, text: str, weights) -> DataFrame:
    """A numbered row per distinct text with the buckets of its bands."""

    @F.pandas_udf("array<long>")
    def buckets(texts: pd.Series) -> pd.Series:
        rows = []
        for t in texts:
            hashes, worth = shingles(t, weights.value)
            if not len(hashes):
                rows.append([])
                continue
            drawn = weighted_samples(hashes, worth, BANDS * ROWS).reshape(BANDS, ROWS)
            total = np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                total = scrambled(total * MULTIPLIER + drawn[:, k])
            rows.append(total.view(np.int64))
        return pd.Series(rows)

    spark = df.sparkSession
    rows = (df.select(text_key(text).alias("key"), buckets(F.col(f"`{text}`")).alias("buckets"))
            .groupBy("key").agg(F.first("buckets").alias("buckets")))
    # Written once, so the numbers stay the same however often later stages are computed again.
    return sinks.materialize(rows.withColumn("id", F.monotonically_increasing_id()), spark,
                             sinks.fresh_location(spark, "near_duplicates"))


def packed(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """A text's shingles as bytes: the upper half of each hash, then the weights.

    Shingles whose upper halves are equal count as one of their joint weight.
    """
    short, first = np.unique((hashes >> np.uint64(32)).astype("<u4"), return_index=True)
    joint = np.add.reduceat(weights, first) if len(first) else weights
    return short.tobytes() + joint.astype("<f4").tobytes()


def unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(packed) // 2
    return np.frombuffer(packed[:half], "<u4"), np.frombuffer(packed[half:], "<f4")


def joining_links(ids: np.ndarray, roots: np.ndarray, sets: list[bytes], similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes ``roots`` wherever two texts of different classes are similar.

    Every text outside the largest class meets all others at once, through lists of the texts that
    hold each shingle. Classes that a link joins count as one from then on, so there are fewer links
    than classes.
    """
    terms, weights = (np.concatenate(part) for part in zip(*map(unpacked, sets), strict=True))
    sizes = np.array([len(s) // 8 for s in sets])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(len(sets)), sizes)
    totals = np.bincount(owners, weights, len(sets))
    _, terms, held = np.unique(terms, return_inverse=True, return_counts=True)
    order = np.argsort(terms, kind="stable")
    first = np.cumsum(held) - held
    owners, listed = owners[order], weights[order]
    _, classes, members = np.unique(roots, return_inverse=True, return_counts=True)
    links = []
    for i in np.flatnonzero(classes != members.argmax()):
        mine = slice(ends[i] - sizes[i], ends[i])
        lengths = held[terms[mine]]
        at = np.repeat(first[terms[mine]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[at], np.minimum(listed[at], np.repeat(weights[mine], lengths)), len(sets))
        near = (shared >= similarity * (totals + totals[i] - shared)) & (classes != classes[i])
        for other in np.unique(classes[near]):
            links.append((int(ids[i]), int(ids[np.flatnonzero(near & (classes == other))[0]])))
        classes[np.isin(classes, classes[near])] = classes[i]
    return links


def _links_to_leaders(members: DataFrame, sets: DataFrame, leaders: DataFrame, similarity: float) -> DataFrame:
    """Links between each bucket's leader and the texts in it."""

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(unpacked(a), unpacked(b)) >= similarity
                          for a, b in zip(one, other, strict=True)], dtype=bool)

    pairs = (members.join(leaders, "bucket").where("id <> leader")
             .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct())
    return (pairs.join(sets.withColumnsRenamed({"id": "b", "shingles": "other"}), "b")
            .join(sets.withColumnsRenamed({"id": "a", "shingles": "one"}), "a")
            .where(similar("one", "other")).select("a", "b"))


def _links_between_classes(places: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join classes (``root``) within each ``bucket``.

    A bucket of more than ``BLOCK_BYTES`` is cut into parts, and each two parts meet in a task.
    """

    def join_classes(block: pd.DataFrame) -> pd.DataFrame:
        found = joining_links(block["id"].to_numpy(), block["root"].to_numpy(), list(block["shingles"]), similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    sized = places.join(sets.select("id", F.length("shingles").alias("size")), "id")
    parts = sized.groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts"))
    blocks = (places.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("bucket", "id", "root", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other")))
    return blocks.join(sets, "id").groupBy("bucket", "one", "other").applyInPandas(join_classes, "a long, b long")


def text_classes(df: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``key`` (see ``text_key``) and ``class_id`` of each distinct text."""
    spark = df.sparkSession

    def write(rows: DataFrame) -> DataFrame:
        return sinks.materialize(rows, spark, sinks.fresh_location(spark, "near_duplicates"))

    weights = spark.sparkContext.broadcast(word_weights(df, text))

    @F.pandas_udf("binary")
    def shingle_sets(texts: pd.Series) -> pd.Series:
        return pd.Series([packed(*shingles(t, weights.value)) for t in texts])

    distinct = _distinct_texts(df, text, weights)
    members = distinct.select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = write(members.join(shared, "bucket"))
    # Only texts that share a bucket are looked at again, each of them once.
    wanted = members.select("id").distinct().join(distinct.select("id", "key"), "id")
    sets = write(df.select(text_key(text).alias("key"), F.col(f"`{text}`").alias("text")).join(wanted, "key")
                 .groupBy("id").agg(F.first("text").alias("text")).select("id", shingle_sets("text").alias("shingles")))
    # The text that meets most others leads: in a group of edited copies, that is their source.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    leaders = write(members.join(met, "id").groupBy("bucket")
                    .agg(F.min_by("id", F.struct(-F.col("met"), "id")).alias("leader")))
    links = write(_links_to_leaders(members, sets, leaders, similarity))
    roots = components(links)
    # A leader has met its whole bucket. The others have yet to meet where they are of several classes.
    places = (members.join(leaders, "bucket").where("id <> leader").join(roots, "id", "left")
              .select("bucket", "id", F.coalesce("root", "id").alias("root")))
    several = places.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    places = write(places.join(several.select("bucket"), "bucket"))
    more = write(_links_between_classes(places, sets, similarity))
    if not more.isEmpty():
        roots = components(links.union(more))
    return distinct.join(roots, "id", "left").select("key", F.coalesce("root", "id").alias("class_id"))


def near_duplicates(df: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``df`` with the ``class_id`` that all texts similar to each other, directly or by a chain, share."""
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != "class_id"], text_key(text).alias("_key"))
    return rows.join(text_classes(df, text, similarity).withColumnRenamed("key", "_key"), "_key", "left").drop("_key")


def first_of_class(df: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row of each ``class_id``: that of the least id, nulls last; of equal ids, any one of them."""
    order = F.struct(F.col(f"`{id}`").isNull(), F.col(f"`{id}`"))
    least = df.groupBy("class_id").agg(F.min(order).alias("_least")).withColumnRenamed("class_id", "_class")
    kept = df.join(least, (F.col("class_id") == F.col("_class")) & (order == F.col("_least")), "left_semi")
    return kept.dropDuplicates(["class_id"])
