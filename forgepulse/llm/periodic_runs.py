"""Periodic runs: stretches of words that repeat with a fixed period, and texts without the repeats.

A run of period q that can't be extended is a pair of equal strings, q words apart, that differ in the
word before and in the word after: a maximal pair. A batch of texts is laid end to end, each with an
alphabet of its own, and the suffix array's longest-common-prefix intervals are walked bottom-up.
Every interval holds its suffixes in text order, each with the class of its left word. Where two
subtrees meet, suffixes of different classes make maximal pairs as long as the interval is deep.
Only those count whose distance is short against that length, and these are neighbours in the merged
order, so the smaller subtree's suffixes look at their neighbours and nothing is extended.

Null and empty texts have no words and no runs. Repeated rows are judged alike, each on its own text.
"""

from __future__ import annotations

from bisect import bisect
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.llm.repetition import suffix_ranks

#: Characters of the texts that share one suffix array; a longer text gets one of its own.
BLOCK_CHARS = 2_400_000
#: Suffixes from which an interval keeps them in a structure that grows at both ends.
LONG = 512


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix of the suffix array has in common with the next one."""
    n = len(order)
    a, b, common = order[:-1], order[1:], np.zeros(max(n - 1, 0), np.int64)
    for step in range(len(levels) - 1, -1, -1):
        rank, x, y = levels[step], np.minimum(a + common, n), np.minimum(b + common, n)
        common += np.where((rank[x] == rank[y]) & (x < n) & (y < n), 1 << step, 0)
    return common


def find_runs(codes: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """``start, end, period`` of every run of ``codes``, by start and period.

    A run has ``min_words`` words and ``min_repeats`` periods at least, and its period is its least.
    """
    found: dict[tuple[int, int], int] = {}
    if len(codes) >= min_words:
        order, levels = suffix_ranks(codes)
        common = common_prefixes(order, levels)
        # A run is its period longer than the pair, so this is the least depth that a run can have.
        depth = -(-min_words * (min_repeats - 1) // min_repeats)
        lefts = np.r_[-1, codes[:-1]].tolist()
        for first, last in _deep_parts(order, common, depth, min_repeats):
            _walk(order[first:last + 1].tolist(), common[first:last].tolist(), lefts, min_words, min_repeats, found)
    runs = np.array([(start, end, period) for (start, end), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _deep_parts(order: np.ndarray, common: np.ndarray, depth: int, min_repeats: int) -> list[tuple[int, int]]:
    """Largest parts of the suffix array whose neighbours share ``depth`` words, as first and last
    place; without those in which all suffixes are too far apart for a run."""
    deep = np.r_[False, common >= depth, False]
    firsts, lasts = np.flatnonzero(~deep[:-1] & deep[1:]), np.flatnonzero(deep[:-1] & ~deep[1:])
    if not len(firsts):
        return []
    sizes = lasts - firsts + 1
    part = np.repeat(np.arange(len(firsts)), sizes)
    places = order[np.arange(len(part)) + np.repeat(firsts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)]
    by = np.lexsort((places, part))
    gaps = np.diff(places[by])
    gaps[part[1:] != part[:-1]] = len(order)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    least = np.minimum.reduceat(np.r_[gaps, len(order)], starts)
    deepest = np.maximum.reduceat(np.r_[common, 0], np.c_[firsts, lasts].ravel())[::2]
    near = least * (min_repeats - 1) <= deepest
    return list(zip(firsts[near].tolist(), lasts[near].tolist()))


def _walk(suffixes: list[int], common: list[int], lefts: list[int], min_words: int, min_repeats: int,
          found: dict[tuple[int, int], int]) -> None:
    """Merge the intervals of one part bottom-up and note the runs between their subtrees."""

    def pair(i: int, j: int, depth: int) -> None:
        period = j - i
        if lefts[i] != lefts[j] and period * (min_repeats - 1) <= depth and period + depth >= min_words:
            run = (i, j + depth)
            found[run] = min(period, found.get(run, period))

    def merged(a, b, depth: int):
        small, large = (a, b) if len(a) < len(b) else (b, a)
        if len(large) > LONG and isinstance(large, list):
            large = deque(large)
        places = [0 if i < large[0] else len(large) if i > large[-1] else bisect(large, i) for i in small]
        for i, at in zip(small, places):
            if at:
                pair(large[at - 1], i, depth)
            if at < len(large):
                pair(i, large[at], depth)
        for shift, i in enumerate(small):
            large.insert(places[shift] + shift, i)
        return large

    # Intervals still open, outermost first: their depth and the suffixes of their finished subtrees.
    open_ = []
    current = [suffixes[0]]
    for suffix, depth in zip(suffixes[1:], common):
        while open_ and open_[-1][0] > depth:
            inner, others = open_.pop()
            current = merged(others, current, inner)
        if open_ and open_[-1][0] == depth:
            current = merged(open_.pop()[1], current, depth)
        open_.append((depth, current))
        current = [suffix]
    while open_:
        depth, others = open_.pop()
        current = merged(others, current, depth)


def _judge(texts: list[str], min_words: int, min_repeats: int) -> list[tuple]:
    """For each text its runs' starts, lengths and periods, and the words left without the repeats."""
    words = [t.encode().split() for t in texts]
    sizes = [len(w) for w in words]
    flat = np.empty(sum(sizes), object)
    flat[:] = [w for ws in words for w in ws]
    ends = np.cumsum(sizes)
    codes, alphabet = pd.factorize(flat)
    codes = codes + np.repeat(np.arange(len(texts)), sizes) * len(alphabet)
    runs = find_runs(codes, min_words, min_repeats)
    cuts = np.searchsorted(runs[:, 0], np.r_[0, ends])
    out = []
    for k, (mine, end) in enumerate(zip(words, ends.tolist())):
        start, stop, period = (runs[cuts[k]:cuts[k + 1]] - np.array([end - len(mine)] * 2 + [0])).T
        if len(start):
            change = np.zeros(len(mine) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            mine = [w for w, extra in zip(mine, np.cumsum(change).tolist()) if not extra]
        out.append((start, stop - start, period, b" ".join(mine).decode()))
    return out


def periodic_runs(df: DataFrame, text: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """``df`` with the ``runs`` of each text (start, length, period; in words, from 0) and
    ``collapsed``, its words without what runs repeat after their first period.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, block, size = [], [], 0
            for t in batch:
                t = t or ""
                if block and size + len(t) > BLOCK_CHARS:
                    rows += _judge(block, min_words, min_repeats)
                    block, size = [], 0
                block.append(t)
                size += len(t)
            rows += _judge(block, min_words, min_repeats) if block else []
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    zipped = F.arrays_zip("_found.starts", "_found.lengths", "_found.periods")
    runs = zipped.cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    found = df.withColumn("_found", judge(F.col(f"`{text}`").cast("string")))
    return attach(found, F.struct(runs.alias("runs"), F.col("_found.collapsed").alias("collapsed")),
                  ["runs", "collapsed"]).drop("_found")
