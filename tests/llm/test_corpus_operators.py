"""Operators that compare texts with each other, against plain versions of their rules."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from forgepulse.llm import decontamination, near_duplicates, packing, repeated_passages
from pyspark.sql import functions as F
from tests.llm.conftest import prose

WORD_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_packing_keeps_every_id(odd_texts, odd_rows, no_texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(WORD_VOCABULARY)
    got = packing.pack(packing.token_pieces(odd_texts.where("length(text) < 99999 or text is null or text like '% %'"),
                                            WORD_VOCABULARY, 64), 64).collect()
    expected = []
    for doc_id, text in odd_rows:
        if text is None or len(text) < 99_999 or " " in text:
            ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            expected += [(str(doc_id), k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == sorted(expected)
    bins = defaultdict(list)
    for r in got:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in bins.values():
        ends = 0
        for at, n in sorted(placed):
            assert at == ends
            ends += n
        assert ends <= 64
    assert len(bins) <= -(-sum(r["length"] for r in got) // 64) + 1
    assert packing.pack(packing.token_pieces(no_texts, WORD_VOCABULARY, 64), 64).count() == 0


def test_shards_share_their_part_filled_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 16)
    df = spark.range(400).select("id", (1 + F.col("id") * 7 % 13).alias("length"))
    bins = defaultdict(list)
    for r in packing.pack(df, 64).collect():
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in bins.values():
        assert [at for at, _ in sorted(placed)] == [sum(n for _, n in sorted(placed)[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 64
    total = sum(n for placed in bins.values() for _, n in placed)
    assert sum(map(len, bins.values())) == 400 and len(bins) <= -(-total // 64) + 2


def test_crossover_keeps_a_valid_packing():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 60, 300)
    parents = []
    for seed in (1, 2):
        parents.append(packing.evolve(lengths, [], 100, seed))
    for _ in range(20):
        child = packing.crossover(*parents, lengths, 100, rng)
        filled = np.bincount(child, lengths)
        assert filled.max() <= 100 and filled.min() > 0 and filled.sum() == lengths.sum()
        parents = [child, parents[0]]


def plain_contamination(text: str | None, items: list[tuple]) -> tuple:

    def cut(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))

    words, hit, found = cut(text), set(), set()
    for item, body in items:
        item_words = cut(body)
        size = min(13, len(item_words))
        grams = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit |= {*range(i, i + size)}
                found.add(str(item))
    return (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(),
            len(hit) > 0 and 20 * len(hit) >= len(words))


def test_contamination_matches_plain_rules(spark, odd_rows, odd_texts, no_texts):
    a = odd_rows[0][1]
    items = [(1, " ".join(a.split()[20:60])), (10, "One!"), (2, None), (3, "..."), (4, " ".join(a.split()[30:43]).upper()),
             (5, "b, c d"), (6, prose(77, 30))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.contamination(odd_texts, benchmark)
    got = found.select("text", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert len(got) == len(odd_rows)
    for text, *figures in got:
        assert tuple(figures) == plain_contamination(text, items)
    cleaned = decontamination.remove_hits(found).select("text", "n_hit", "n_words")
    for text, n_hit, n_words in cleaned.collect():
        assert plain_contamination(text, [])[0] == n_words - n_hit
    assert decontamination.contamination(no_texts, benchmark).count() == 0
    assert decontamination.contamination(odd_texts, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0


def test_contamination_runs_without_python(odd_texts, spark):
    benchmark = spark.createDataFrame([(1, prose(1, 40))], "item_id int, text string")
    plan = decontamination.contamination(odd_texts, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "CartesianProduct" not in plan


def plain_removal(rows: list[tuple]) -> dict:
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if seen.setdefault(window, (doc_id, i)) != (doc_id, i):
                gone |= {*range(i, i + 20)}
        out[doc_id] = (len(words), len(gone), sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest())
    return out


def test_repeated_passages_match_plain_rules(spark, odd_rows, odd_texts, no_texts, data_dir):
    rows = [r for r in odd_rows if r[0] not in (None, 4)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), digest=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == plain_removal(rows)
    assert repeated_passages.remove_repeats(odd_texts).count() == len(odd_rows)
    assert repeated_passages.remove_repeats(no_texts).count() == 0
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    got = repeated_passages.remove_repeats(documents, digest=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == plain_removal(
        [tuple(r) for r in documents.collect()])


def test_passages_that_branch_and_meet_again_match_plain_rules(spark):
    rng, shared = random.Random(11), [prose(90 + k, 45).split() for k in range(4)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(shared)
            start = rng.randrange(20)
            words += passage[start:start + rng.randrange(8, 45)] + [f"own{rng.randrange(3)}"] * rng.randrange(3)
        rows.append((doc_id, " ".join(words)))
    rows.append((60, "again " * 70))
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), digest=True).collect()
    expected = plain_removal(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == expected
    assert sum(removed > 0 for _, removed, _ in expected.values()) > 20


def classes_of(df) -> set[frozenset]:
    members = defaultdict(set)
    for r in df.collect():
        members[r["class_id"]].add(r["doc_id"])
    return {frozenset(m) for m in members.values()}


def test_near_duplicates_find_edited_copies(spark, odd_texts, odd_rows, no_texts):
    base = prose(50, 400).split()
    rows = [(100 + k, " ".join("new" if i == 7 * k else w for i, w in enumerate(base))) for k in range(40)]
    rows += [(k, prose(k, 200)) for k in range(30)] + [(200, " ".join(base)), (201, " ".join(base)), (202, " ".join(base[:150]))]
    got = classes_of(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {frozenset({*range(100, 140), 200, 201}), frozenset({202}), *(frozenset({k}) for k in range(30))}
    found = near_duplicates.near_duplicates(odd_texts)
    groups = classes_of(found)
    assert found.count() == len(odd_rows) and any({1, 2, 3} <= g for g in groups) and any({5, 6} <= g for g in groups)
    kept = near_duplicates.first_of_class(found)
    assert kept.count() == found.select("class_id").distinct().count()
    assert near_duplicates.near_duplicates(no_texts).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(5)
    weights = rng.uniform(0.2, 1, near_duplicates.FREQUENCIES).astype(np.float32)
    words = prose(60, 500).split()
    for edits in (3, 12, 40):
        other = list(words)
        for i in rng.choice(500, edits, replace=False):
            other[i] = f"edit{i}"
        a, b = (near_duplicates.shingles(" ".join(w), weights) for w in (words, other))
        same = np.mean(near_duplicates.weighted_samples(*a, 2000) == near_duplicates.weighted_samples(*b, 2000))
        assert same == pytest.approx(near_duplicates.weighted_jaccard(a, b), abs=0.05)


def classes_by_all_pairs(ids: list[int], roots: list[int], sets: list[bytes], links: list[tuple] | None) -> set[frozenset]:
    """Classes after joining ``roots`` by links, or, without links, by comparing all pairs."""
    classes = {i: {j for j, other in zip(ids, roots, strict=True) if other == root} for i, root in zip(ids, roots, strict=True)}
    if links is None:
        whole = dict(zip(ids, map(near_duplicates.unpacked, sets), strict=True))
        links = [(a, b) for a in ids for b in ids if a < b and near_duplicates.weighted_jaccard(whole[a], whole[b]) >= 0.8]
    for a, b in links:
        joined = classes[a] | classes[b]
        classes |= dict.fromkeys(joined, joined)
    return {frozenset(c) for c in classes.values()}


def edited_copies(seed: int, copies: int, edits: int) -> list[str]:
    """Copies of one text with up to ``edits`` changes; some repeat the changes of the copy before."""
    rng, base, texts = random.Random(seed), prose(seed, 150).split(), []
    for k in range(copies):
        words = list(texts[-1].split() if k % 5 == 4 else base)
        for _ in range(1 if k % 5 == 4 else rng.randrange(edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
        texts.append(" ".join(words))
    return texts


def test_links_between_classes_join_what_all_pairs_join():
    weights = np.random.default_rng(8).uniform(0.2, 1, near_duplicates.FREQUENCIES).astype(np.float32)
    texts = edited_copies(80, 60, 25) + [prose(k, 60) for k in range(5)]
    sets = [near_duplicates.packed(*near_duplicates.shingles(t, weights)) for t in texts]
    ids = [*range(1000, 1000 + len(texts))]
    for roots in (ids, [ids[0]] * 2 + ids[2:]):
        links = near_duplicates.joining_links(np.array(ids), np.array(roots), sets, 0.8)
        assert len(links) < len(set(roots))
        assert classes_by_all_pairs(ids, roots, sets, links) == classes_by_all_pairs(ids, roots, sets, None)


def test_classes_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    rows = [*enumerate(edited_copies(81, 80, 25))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = classes_of(near_duplicates.near_duplicates(df))
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    assert classes_of(near_duplicates.near_duplicates(df)) == whole
    assert 1 < len(whole) < len(rows)


def test_packed_shingles_stay_distinct():
    hashes = np.array([1 << 32, (1 << 32) + 5, 3 << 32], np.uint64)
    terms, weights = near_duplicates.unpacked(near_duplicates.packed(hashes, np.array([0.5, 0.25, 1], np.float32)))
    assert terms.tolist() == [1, 3] and weights.tolist() == [0.75, 1]
    assert near_duplicates.packed(hashes[:0], np.zeros(0, np.float32)) == b""
