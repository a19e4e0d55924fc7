"""Quality scores by nearest-neighbour voting among labelled texts in a latent-semantic space.

Terms are pairs of neighbouring bytes, hashed into a fixed number of buckets, and how well the text
compresses: they tell prose from shouting, symbol junk, tables and endless repeats in any language. A bounded sample of labelled
texts gives term weights, the leading singular directions and the labelled vectors, which are all of
fixed size and go to every task. There each text's exact cosine with every labelled vector is
computed in blocks, and the nearest ones vote with their similarity.

A null text counts as empty. A text without terms has no neighbours and scores the sample's mean.
Repeated rows score alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.llm.encoded_words import batches_by_bytes

TERMS = 1024
BLOCK_BYTES = 1 << 21
#: Steps of the compressed share of a text's bytes, and how much the step weighs against all pairs.
SHARES, SHARE_WEIGHT = np.linspace(0.05, 0.65, 13), 0.8


def term_counts(texts: list[str]) -> np.ndarray:
    """Damped counts of each text's hashed byte pairs, a row per text."""
    rows, at = np.zeros((len(texts), TERMS), np.float32), 0
    for raw in batches_by_bytes((t or "").encode() for t in texts):  # what is made of each byte stays small
        data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
        owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        terms = (data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)) >> np.uint32(22)
        inside = owner[:-1] == owner[1:]
        cells = (owner[:-1] * TERMS + terms)[inside]
        rows[at:at + len(raw)] = np.bincount(cells, minlength=len(raw) * TERMS).reshape(len(raw), TERMS)
        at += len(raw)
    return np.log1p(rows)


def compressed_step(texts: list[str]) -> np.ndarray:
    """A row per text with the step of its compressed share set, shared with the next one."""
    raw = [(t or "").encode() for t in texts]
    share = np.array([len(zlib.compress(r, 1)) / max(len(r), 1) for r in raw])
    away = np.abs(np.clip(share, SHARES[0], SHARES[-1])[:, None] - SHARES) / (SHARES[1] - SHARES[0])
    return (SHARE_WEIGHT * _unit(np.maximum(0, 1.5 - away))).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """A fitted classifier; a few megabytes, whatever it is applied to."""

    weights: np.ndarray     # of terms, by how few labelled texts hold them
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray     # labelled texts x dimensions, of length 1
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, dimensions: int, neighbours: int) -> NeighbourVote:
        counts = np.concatenate([term_counts(texts[k:k + 256]) for k in range(0, len(texts), 256)])
        weights = np.log((len(texts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
        rows = _unit(np.hstack([_unit(counts * weights), compressed_step(texts)]))
        _, vectors = np.linalg.eigh(rows.T @ rows)
        directions = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32)
        return cls(weights, directions, _unit(rows @ directions), labels.astype(np.float32), neighbours)

    def score(self, texts: list[str]) -> np.ndarray:
        counts = term_counts(texts)
        rows = np.hstack([_unit(counts * self.weights), compressed_step(texts)])
        near = _unit(rows @ self.directions) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        total = votes.sum(axis=1)
        mean = float(self.labels.mean())
        return np.where(total > 1e-6, (votes * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-6), mean)


def labelled_sample(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", each: int = 1500) -> DataFrame:
    """At most ``each`` texts of either label, 0 or 1, drawn by a hash of their content.

    Keys and hashes are joined and drawn first, and only the drawn texts are fetched, so no text is shuffled
    for the sake of its label.
    """
    order = F.xxhash64(F.col(f"`{text}`").cast("string"))
    known = labels.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{label}`").cast("int").alias(label))
    hashes = texts.select(F.col(f"`{key}`").alias("_key"), order.alias("_order")).join(known, "_key").checkpoint()
    zeros, ones = (hashes.where(F.col(label) == value).orderBy("_order", "_key").limit(each) for value in (0, 1))
    drawn = F.broadcast(zeros.unionByName(ones))
    rows = texts.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias(text), order.alias("_order"))
    return rows.join(drawn, ["_key", "_order"]).dropDuplicates(["_key", "_order", label]).select(text, label)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", each: int = 1500,
                dimensions: int = 48, neighbours: int = 25) -> NeighbourVote:
    """Fit on at most ``each`` texts of either label, drawn by a hash of their content.

    Labels are 0 or 1; rows with another or none are left out. There has to be one at least.
    """
    rows = labelled.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{label}`").cast("int").alias("label"))
    order = F.xxhash64("text")
    drawn = [r for value in (0, 1) for r in rows.where(F.col("label") == value).orderBy(order).limit(each).collect()]
    if not drawn:
        raise ValueError("no labelled texts to learn from")
    return NeighbourVote.fit([r["text"] for r in drawn], np.array([r["label"] for r in drawn]), dimensions, neighbours)


def quality_scores(df: DataFrame, model: NeighbourVote, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``df`` with a ``score`` from 0 to 1 and ``predicted``, 1 from ``threshold`` on."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores, block, size = [], [], 0
            for t in batch:
                if block and (size + len(t or "") > BLOCK_BYTES or len(block) == 512):
                    scores.append(shared.value.score(block))
                    block, size = [], 0
                block.append(t)
                size += len(t or "")
            if block:
                scores.append(shared.value.score(block))
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    result = F.struct(score(F.col(f"`{text}`")).alias("score"))
    return attach(df, result, ["score"]).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
