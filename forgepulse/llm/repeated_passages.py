"""Long passages that repeat within or across texts, removed but for their first occurrence.

Every stretch of ``window`` words is an edge of a de Bruijn graph. Its anchor is the one of its k-mers
with the least hash, so equal edges have equal anchors, and consecutive edges with one anchor form a
path. The graph shrinks in steps, and only what may still differ is compared further:

1. An anchor that has the same path wherever it occurs doesn't branch. Its edges all occur first where
   the path does, at its least source coordinate (id, then place), and need no look of their own.
2. Of the other anchors, equal paths merge into one, which keeps its least coordinate and its edges.
3. The edges of these merged paths are told apart, each with its own least coordinate.

The coordinates go back to their texts; every other occurrence of an edge is a repeat and goes.

Every shuffle takes minima before it sends, so a passage that stands in a third of all texts is a row
per task. Edges are equal if two 64-bit hashes agree, that of the anchor and that of all words. Null and
empty texts have no words. Rows that agree in id and text count as one text; texts that share an id are
told apart by their content.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.llm.word_hashes import MULTIPLIER, scrambled, word_hashes

WINDOW, ANCHOR = 20, 6
FIELDS = ["n_words", "n_removed", "kept_text"]
LOW = np.uint64(0xFFFFFFFF)
NOWHERE = np.zeros(0, np.int64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


class Passages:
    """A text's words as running sums, from which any stretch of them is hashed in one step."""

    def __init__(self, text: str | None):
        words = word_hashes(text)
        self.n_words = len(words)
        size = 1 << max(12, len(words).bit_length())
        self.sums = np.r_[np.uint64(0), np.cumsum(words * _powers(int(MULTIPLIER), size)[:len(words)])]
        self.shifts = _powers(pow(int(MULTIPLIER), -1, 1 << 64), size)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[ends] - self.sums[starts]) * self.shifts[starts])

    def paths(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first edge of each path, the edge after its last, and where its anchor stands."""
        n, span = self.n_words - ANCHOR + 1, window - ANCHOR + 1
        if n < span:
            return NOWHERE, NOWHERE, NOWHERE
        at = np.arange(n)
        # The upper half of each number is the hash, the lower one the place: minima give both.
        least, width = (self.hashes(at, at + ANCHOR) & ~LOW) | at.astype(np.uint64), 1
        while width < span:
            step = min(width, span - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        places = (least & LOW).astype(np.int64)
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        return first, np.r_[first[1:], len(places)], places[first]


def spread(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All edges of the paths from ``first`` up to ``end``, path after path."""
    sizes = end - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _lists(sizes: list[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _longs(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([NOWHERE, *[p.view(np.int64) for p in parts]]))


def _places(found) -> np.ndarray:
    """A text's list of places; null is none."""
    return NOWHERE if found is None else np.asarray(found, np.int64)


def plain(packed: bytes | None) -> str | None:
    return None if packed is None else zstandard.ZstdDecompressor().decompress(packed).decode()


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   digest: bool = False) -> DataFrame:
    """``df`` with ``n_words``, ``n_removed`` and ``kept_text``: the words that no repeated window
    covers, joined by blanks. digest: give ``kept_sha256`` instead of the text."""

    @F.pandas_udf("binary")
    def compressed(texts: pd.Series) -> pd.Series:
        """Texts as they travel: whole ones are a large part of what the shuffles move."""
        pack = zstandard.ZstdCompressor().compress
        return pd.Series([None if t is None else pack(t.encode()) for t in texts], dtype=object)

    @F.pandas_udf("string")
    def restored(texts: pd.Series) -> pd.Series:
        return pd.Series([plain(t) for t in texts], dtype=object)

    @F.arrow_udf("array<struct<anchor: long, path: long, at: long>>")
    def all_paths(texts: pa.Array) -> pa.Array:
        sizes, columns = [], ([], [], [])
        for t in texts.to_pylist():
            words = Passages(t)
            first, end, anchor = words.paths(window)
            sizes.append(len(first))
            found = words.hashes(anchor, anchor + ANCHOR), words.hashes(first, end + window - 1), first
            for column, values in zip(columns, found, strict=True):
                column.append(values)
        return _lists(sizes, pa.StructArray.from_arrays([*map(_longs, columns)], ["anchor", "path", "at"]))

    @F.arrow_udf("array<struct<anchor: long, path: long, at: long, edges: array<long>>>")
    def open_paths(texts: pa.Array, alone: pa.Array, leading: pa.Array) -> pa.Array:
        """Paths that occur again or branch. Where one that doesn't branch comes first, it has no
        edges: as the least of its copies, it takes theirs away."""
        sizes, columns, lengths, edges = [], ([], [], []), [], []
        for t, single, leads in zip(texts.to_pylist(), alone.to_pylist(), leading.to_pylist(), strict=True):
            words = Passages(plain(t))
            first, end, anchor = words.paths(window)
            shared = ~np.isin(first, _places(single))
            first, end, anchor = first[shared], end[shared], anchor[shared]
            sizes.append(len(first))
            found = words.hashes(anchor, anchor + ANCHOR), words.hashes(first, end + window - 1), first
            for column, values in zip(columns, found, strict=True):
                column.append(values)
            end = np.where(np.isin(first, _places(leads)), first, end)
            lengths += (end - first).tolist()
            at = spread(first, end)
            edges.append(words.hashes(at, at + window))
        fields = [*map(_longs, columns), _lists(lengths, _longs(edges))]
        return _lists(sizes, pa.StructArray.from_arrays(fields, ["anchor", "path", "at", "edges"]))

    last_field = "kept_sha256" if digest else "kept_text"

    @F.pandas_udf(f"n_words long, n_removed long, {last_field} string")
    def kept(texts: pd.Series, alone: pd.Series, leading: pd.Series, originals: pd.Series) -> pd.DataFrame:
        rows = []
        for t, single, leads, firsts in zip(texts, alone, leading, originals, strict=True):
            t = plain(t)
            first, end, _ = Passages(t).paths(window)
            words = (t or "").encode().split()
            later = np.zeros(len(words) + 1, np.int64)
            others = ~np.isin(first, np.r_[_places(single), _places(leads)])
            later[spread(first[others], end[others])] = 1
            later[_places(firsts)] = 0
            covered = np.cumsum(later - np.r_[np.zeros(window, np.int64), later][:len(later)])[:-1] > 0
            left = b" ".join([w for w, gone in zip(words, covered.tolist(), strict=True) if not gone])
            rows.append((len(words), int(covered.sum()), sha256(left).hexdigest() if digest else left.decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", last_field])

    taken, body = {*FIELDS, last_field}, F.col(f"`{text}`")
    texts = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken], F.hash(body).alias("_text"))
    source = [id, "_text"]

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        """Each text with its row of ``right``, null ids included."""
        right = right.withColumnsRenamed({c: f"{c}_" for c in source})
        on = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in source]
        return left.join(right, on, "left").drop(*[f"{c}_" for c in source])

    straight = (texts.select(*source, F.inline(all_paths(body))).groupBy("anchor")
                .agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high"),
                     F.min(F.struct(*source, "at")).alias("first"))
                .where("low = high").select("first.*", "n").groupBy(*source)
                .agg(F.collect_list(F.when(F.col("n") == 1, F.col("at"))).alias("_alone"),
                     F.collect_list(F.when(F.col("n") > 1, F.col("at"))).alias("_leading")))
    known = meet(texts.withColumn(text, compressed(body)), straight)
    merged = (known.select(*source, F.inline(open_paths(body, "_alone", "_leading"))).groupBy("anchor", "path")
              .agg(F.min(F.struct(*source, "at", "edges")).alias("first")).select("anchor", "first.*"))
    first = (merged.select("anchor", *source, "at", F.posexplode("edges").alias("step", "edge"))
             .groupBy("anchor", "edge").agg(F.min(F.struct(*source, (F.col("at") + F.col("step")).alias("at"))).alias("first"))
             .select("first.*").groupBy(*source).agg(F.collect_list("at").alias("_first")))
    found = kept(body, "_alone", "_leading", "_first")
    return attach(meet(known, first), found, ["n_words", "n_removed", last_field]).withColumn(text, restored(body)).drop(
        "_text", "_alone", "_leading", "_first")
