"""Packing texts into training sequences of fixed capacity with a grouping genetic algorithm.

Texts become token ids; only a text longer than a sequence is cut. Pieces that fill a sequence
stand alone. The rest is dealt by hash into shards of a few thousand pieces, each a packing problem
of its own. The emptiest sequences of all shards are packed again in further rounds until one shard is
left, so shards cost next to nothing. Several islands evolve packings of each
shard: crossover injects whole well-filled sequences of one packing into another, removes the
duplicates with the sequences that held them and best-fits the displaced pieces. Between epochs the
islands of a shard exchange their elites through a shuffle. Only lengths travel, never texts.

A null text counts as empty and still takes the one id that ends every text. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.llm.word_parts import word_ids
from forgepulse.sources import sinks

PIECE = "array<struct<piece int, start long, length long, ids_crc32 long>>"
SHARD_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS = 3, 2, 6


def token_pieces(df: DataFrame, vocabulary: str, capacity: int, text: str = "text") -> DataFrame:
    """A row per piece of each text: ``piece``, ``start``, ``length`` and a checksum of its ids.

    The vocabulary must drop white space, as word-end vocabularies do; id 0 ends each text.
    """

    @F.pandas_udf(PIECE)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoded = word_ids(vocabulary)
        for batch in batches:
            rows = []
            for ids in encoded(batch):
                ids += bytes(4)
                rows.append([{"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                             for k, at in enumerate(range(0, len(ids), 4 * capacity))
                             for part in [ids[at:at + 4 * capacity]]])
            yield pd.Series(rows)

    others = [c for c in df.columns if c.lower() != text.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in others], F.explode(cut(F.col(f"`{text}`"))).alias("_piece"))
    return attach(rows, F.col("_piece"), ["piece", "start", "length", "ids_crc32"]).drop("_piece")


def best_fit(pieces, lengths: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put each piece into the fullest bin that still takes it, or else into a new one."""
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_at = 0  # bit f is set if a bin has f left
    for b, f in enumerate(free):
        if f:
            by_free[f].append(b)
            open_at |= 1 << f
    for i, need in zip(pieces.tolist(), lengths[pieces].tolist(), strict=True):
        if fits := open_at >> need:
            f = need + (fits & -fits).bit_length() - 1
            b = by_free[f].pop()
            if not by_free[f]:
                open_at ^= 1 << f
        else:
            b, f = len(free), capacity
            free.append(f)
        bins[i] = b
        free[b] = f = f - need
        if f:
            by_free[f].append(b)
            open_at |= 1 << f


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    """A packing like ``a`` that takes over whole well-filled bins of ``b``."""
    filled = np.bincount(b, lengths)
    chosen = (filled >= np.median(filled)) & (rng.random(len(filled)) < 0.5)
    injected = chosen[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[injected]] = True
    displaced = np.flatnonzero(broken[a] & ~injected)
    kept = np.ones(len(a), bool)
    kept[displaced] = False
    child = np.where(injected, b + len(broken), a)
    names, child[kept] = np.unique(child[kept], return_inverse=True)
    free = (capacity - np.bincount(child[kept], lengths[kept], len(names))).astype(int).tolist()
    best_fit(displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, child, free, capacity)
    return child


def fitness(bins: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then rather full and nearly empty ones than even ones. Less is better."""
    filled = np.bincount(bins, lengths)
    return len(filled), -float(np.square(filled).sum())


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing that an island finds, starting from the elites that have come to it."""
    rng, least = np.random.default_rng(seed), ceil(lengths.sum() / capacity)
    population = [np.asarray(e, np.int64) for e in elites]
    while len(population) < 3:
        noise = rng.uniform(0.9, 1.1, len(lengths)) if population or seed % ISLANDS else 1
        bins, free = np.zeros(len(lengths), np.int64), []
        best_fit(np.argsort(-lengths * noise, kind="stable"), lengths, bins, free, capacity)
        population.append(bins)
        if len(free) == least:
            return bins
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: fitness(p, lengths))
        if len(np.bincount(population[0])) == least:
            break
        a, b = rng.permutation(len(population))[:2]
        population[-1] = crossover(population[a], population[b], lengths, capacity, rng)
    return min(population, key=lambda p: fitness(p, lengths))


def _places(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each piece starts in its bin, without gaps."""
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    new = np.r_[True, bins[order][1:] != bins[order][:-1]]
    base = (ends - lengths[order])[np.flatnonzero(new)][np.cumsum(new) - 1]
    places = np.empty(len(bins), np.int64)
    places[order] = ends - lengths[order] - base
    return places


def _pack_shards(items: DataFrame, first: int, shards: int, capacity: int) -> DataFrame:
    """Where each ``_item`` of length ``n`` goes: ``shard`` (numbered from ``first``), ``bin`` and ``place``.

    ``dealt`` chooses the shard. ``old`` is the item's bin in a packing to start from, if not null.
    ``rest`` marks the items of each shard's emptiest bin.
    """
    islands = (items.groupBy((first + F.pmod("dealt", F.lit(shards))).alias("shard"))
               .agg(F.sort_array(F.collect_list(F.struct("n", "_item", "old")), asc=False).alias("pieces"))
               .select("shard", F.col("pieces._item").alias("items"), F.col("pieces.n").alias("lengths"),
                       F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                       F.filter(F.array("pieces.old"), lambda bins: bins[0].isNotNull()).alias("elites")))

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best, bins = [], []
                for row in batch.itertuples():
                    lengths = np.asarray(row.lengths, np.int64)
                    seed = (int(row.shard) * EPOCHS + number) * ISLANDS + int(row.island)
                    best.append(evolve(lengths, list(row.elites), capacity, seed))
                    bins.append(list(fitness(best[-1], lengths)))
                yield batch[["shard", "island", "items", "lengths"]].assign(best=best, fitness=bins)
        return run

    schema = "shard long, island int, items array<long>, lengths array<long>, best array<long>, fitness array<double>"
    for number in range(EPOCHS):
        evolved = islands.mapInPandas(epoch(number), schema)
        # Migration: every island of a shard gets the elites of all.
        met = evolved.groupBy("shard").agg(
            F.first("items").alias("items"), F.first("lengths").alias("lengths"),
            F.collect_list("best").alias("elites"), F.min_by("best", "fitness").alias("best"))
        islands = met.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths, bins = np.asarray(row.lengths, np.int64), np.asarray(row.best, np.int64)
                filled = np.bincount(bins, lengths)
                emptiest = np.where(filled > 0, filled, np.inf).argmin()
                yield pd.DataFrame({"_item": row.items, "n": lengths, "shard": row.shard, "bin": bins,
                                    "place": _places(bins, lengths), "rest": bins == emptiest})

    return met.select("shard", "items", "lengths", "best").mapInPandas(
        place, "_item long, n long, shard long, bin long, place long, rest boolean")


def pack(df: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``df`` with ``sequence_id`` and ``offset`` for pieces whose ``length`` is 1 to ``capacity``."""
    spark = df.sparkSession
    df = df.drop("sequence_id", "offset", "_item")
    # Written once: an item keeps its number however often later stages are computed again.
    table = sinks.materialize(df.withColumn("_item", F.monotonically_increasing_id()), spark,
                              sinks.fresh_location(spark, "packing"))
    size = F.col(f"`{length}`")
    items = table.where(size < capacity).select("_item", size.cast("long").alias("n"), F.xxhash64("_item").alias("dealt"),
                                                F.lit(None).cast("long").alias("old"))
    first, shards, placed = 0, max(1, ceil(items.count() / SHARD_PIECES)), None
    while True:
        packed = _pack_shards(items, first, shards, capacity)
        if shards == 1:
            placed = packed if placed is None else placed.unionByName(packed)
            break
        packed = sinks.materialize(packed, spark, sinks.fresh_location(spark, "packing_round"))
        full = packed.where("not rest")
        placed = full if placed is None else placed.unionByName(full)
        # Whole sequences are dealt, so the next round starts from them and never needs more.
        rest, number = packed.where("rest"), F.col("shard") - first
        fewer = max(1, min(ceil(rest.count() / SHARD_PIECES), shards // 2))
        items = rest.select("_item", "n", number.alias("dealt"), F.floor(number / fewer).alias("old"))
        first, shards = first + shards, fewer
    placed = placed.drop("n", "rest")
    alone = size >= capacity
    return (table.join(placed, "_item", "left")
            .withColumn("sequence_id", F.when(alone, -1 - F.col("_item"))
                        .otherwise(F.shiftleft("shard", 24) + F.col("bin")))
            .withColumn("offset", F.when(alone, F.lit(0).cast("long")).otherwise(F.col("place")))
            .drop("_item", "shard", "bin", "place"))
