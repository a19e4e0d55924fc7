"""Source mixing, whitening and periodic runs against plain versions on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from forgepulse.llm import mixing, periodic_runs, whitening
from pyspark.sql import functions as F


def plain_targets(sizes: dict, weights: dict, share: float, repeats: float) -> dict:
    """Share the total by weight; cut what exceeds a limit and share it among the others again."""
    targets, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    free = {s for s in sizes if weights.get(s, 0) > 0}
    while free and left > 1e-6:
        total = sum(weights[s] for s in free)
        gained = {s: targets[s] + left * weights[s] / total for s in free}
        left = sum(max(0, gained[s] - repeats * sizes[s]) for s in free)
        targets |= {s: min(gained[s], repeats * sizes[s]) for s in free}
        free = {s for s in free if targets[s] < repeats * sizes[s]}
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 5.0])
def test_mix_meets_targets(spark, share):
    rng = random.Random(5)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "ü", "", None, "unweighted"]), rng.choice([None, 0, 1, 7, 40, 900]), "kept")
            for i in range(1500)] + [(9000, "tiny", 3, "kept"), (9001, "empty", 0, "kept")]
    weights = {"hot": 1.0, "b": 3.0, "ü": 2.0, "": 3.0, None: 1.0, "tiny": 2.0, "empty": 1.0}
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    named = spark.createDataFrame([*weights.items()], "source string, weight double")
    got = mixing.mix_sources(df, named, share).collect()
    assert len(got) == len(rows)
    again = mixing.mix_sources(df.repartition(7), named, share).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    sizes: dict = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = plain_targets(sizes, weights, share, 2)
    for source, total in sizes.items():
        mine = [r for r in got if r["source"] == source]
        assert {r["source_size"] for r in mine} == {total}
        assert mine[0]["target"] == pytest.approx(expected[source], abs=1e-3)
        largest = max(r["size"] or 0 for r in mine)
        assert abs(sum(r["taken"] for r in mine) - expected[source]) <= largest / 2 + 1e-3
        assert all(r["taken"] in (0, r["size"] or 0, 2 * (r["size"] or 0)) for r in mine)


def test_larger_mix_holds_the_smaller(spark):
    df = spark.range(800).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), (F.col("id") % 50).alias("size"))
    weights = spark.createDataFrame([("0", 1.0), ("1", 1.0), ("2", 5.0)], "source string, weight double")
    small, large = ({r["doc_id"]: r["taken"] for r in mixing.mix_sources(df, weights, share).collect()} for share in (0.4, 0.9))
    assert all(large[k] >= taken for k, taken in small.items()) and small != large


def test_mix_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert mixing.mix_sources(df, weights).count() == 0
    unsized = spark.createDataFrame([(1, "a", 0), (1, "a", None), (None, None, None)], df.schema)
    assert {(r["target"], r["taken"]) for r in mixing.mix_sources(unsized, weights).collect()} == {(0.0, 0)}


def test_word_count_knows_ascii_blanks_only(odd_texts):
    for r in odd_texts.select("text", mixing.word_count().alias("n")).collect():
        assert r["n"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if c is None else float(c) for c in r]) for i, r in enumerate(rows)],
                                 "vec_id long, v array<double>")


def test_whitening_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.standard_normal((400, 24)) @ np.diag(np.linspace(60, 20, 24)) + 1000)
    df = vectors(spark, x)
    model = whitening.fit_whitening(df, "v")
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.count == 400 and model.sums.tolist() == x.sum(axis=0).tolist()
    assert np.allclose(model.eigenvalues, values[::-1][:4], rtol=1e-12)
    assert np.allclose(np.abs((model.components * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    assert model.trace == pytest.approx(values.sum()) and model.identity_error < 1e-10
    got = np.array([r["whitened"] for r in whitening.whiten(df, "v", model).orderBy("vec_id").collect()])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-10)


@pytest.mark.parametrize("rows, components", [([], 0), ([[1, 2, 3]], 0), ([[1, 2]] * 5, 0), ([[1, 2], [3, 4]], 1), ([[5], [7], [7]], 1),
                                              ([[0, 0, 0], [1, 0, 0], [0, 2, 0], [0, 0, 4], [1, 1, 1]], 3)])
def test_components_without_variance_are_left_out(spark, rows, components):
    df = vectors(spark, rows)
    model = whitening.fit_whitening(df, "v")
    assert len(model.eigenvalues) == components
    assert [len(r["whitened"]) for r in whitening.whiten(df, "v", model).collect()] == [components] * len(rows)


def test_only_complete_vectors_are_usable(spark):
    rows = [[1, 2], None, [1, None], [float("nan"), 1], [float("-inf"), 1], [1, 2, 3], [], [3, 4]]
    assert [r["vec_id"] for r in whitening.usable(vectors(spark, rows), "v").orderBy("vec_id").collect()] == [0, 7]
    assert whitening.usable(vectors(spark, []), "v").count() == 0


def plain_runs(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Stretches that agree with themselves shifted, for each period; the least period of each stays."""
    found: dict = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(min_words, min_repeats * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts() -> list[str | None]:
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, "a b\n" * 12 + "a", "a b c d e f g h " * 3, "a b c d e f g h i " * 2 + "a"]
    for _ in range(150):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randrange(1, 160))]
        a = rng.randrange(len(words))
        period = 1 + rng.randrange((len(words) - a) // 3 + 1)
        texts.append("\t".join(words[:a] + [words[a + i % period] for i in range(len(words) - a)] + words[:rng.randrange(9)]))
    return texts + texts[-20:]


def test_runs_match_a_plain_search(spark, odd_rows):
    texts = periodic_texts() + [t for _, t in odd_rows if len(t or "") < 2000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(df).orderBy("doc_id").collect()
    assert len(got) == len(texts) and sum(len(r["runs"]) for r in got) > 50
    for text, r in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 24, 3)
        assert [tuple(x) for x in r["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_long_texts(spark, no_texts):
    assert periodic_runs.periodic_runs(no_texts).count() == 0
    long = "ha " * 60_000 + "end " + "x y z " * 20_000
    (row,) = periodic_runs.periodic_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row["runs"]] == [(0, 60_000, 1), (60_001, 60_000, 3)]
    assert row["collapsed"] == "ha end x y z"
