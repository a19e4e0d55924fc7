"""Operators that judge each text alone, against plain versions of their rules."""

from __future__ import annotations

import os
import re
from hashlib import sha256

import pytest
from forgepulse.llm import html_text, licenses, personal_data, quality, queries, repetition, token_counts
from pyspark.sql import functions as F

from tests.llm.conftest import prose

BYTE_VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def plain_repetition(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    hit = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
            len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_repetition_matches_plain_rules(odd_texts, odd_rows, no_texts):
    got = repetition.repetition_rules(odd_texts).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(odd_rows)
    for text, *figures, kept in got:
        assert tuple(figures) == plain_repetition(text)
        assert not (kept and figures[-1])
    assert repetition.repetition_rules(no_texts).count() == 0


def test_longest_repeat_is_exact():
    import numpy as np
    rng = np.random.default_rng(0)
    for size in (1, 2, 30, 200):
        codes = rng.integers(0, 3, size).astype(np.uint64)
        text = codes.tolist()
        for i, got in enumerate(repetition.repeat_lengths(codes, 2).tolist()):
            best = 0
            for j in range(size):
                k = 0
                while j != i and max(i, j) + k < size and text[i + k] == text[j + k]:
                    k += 1
                best = max(best, k)
            assert got == (best if best >= 2 else 0)


def test_token_counts_match_the_tokenizer(odd_texts, odd_rows, no_texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(BYTE_VOCABULARY)
    got = token_counts.token_counts(odd_texts, BYTE_VOCABULARY).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        text = r["text"] or ""
        if len(text) < 50_000 or " " in text:
            n = len(whole.encode(text, add_special_tokens=False).ids)
            assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512), text[:50]
    assert token_counts.token_counts(no_texts, BYTE_VOCABULARY).count() == 0


@pytest.mark.parametrize("text", ["a \n b", "  a  b  ", "a\n\n\nb", "x\u00a0  y", "don't 've it's", "é à\u3000 ü", "!\x1c a", "\n a"])
def test_parts_hold_whole_tokens(text):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(BYTE_VOCABULARY)
    cut = token_counts.parts(text)
    assert b"".join(cut).decode() == text
    assert sum((whole.encode(p.decode()).ids for p in cut), []) == whole.encode(text).ids


def test_license_names_and_templates(spark, odd_texts, odd_rows, no_texts):
    rows = [(1, "x MIT License y the Apache-License, mit license"), (2, "Licensed under CC BY-NC 4.0."), (3, None),
            (4, "see. " + licenses.TEMPLATES[0][1] + " end"), (5, "license mit"), (6, licenses.TEMPLATES[0][1][:60])]
    got = {r["doc_id"]: r for r in licenses.license_labels(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    one = got[1]
    assert (one["n_words"], one["n_base"], one["first_word"], one["last_word"], one["base_labels"]) == (9, 3, 1, 7, "apache,mit")
    assert (got[2]["base_labels"], got[2]["labels"], got[2]["first_word"]) == ("", "cc-by-nc", None)
    assert got[4]["labels"] == "mit" and got[4]["score"] == pytest.approx(1)
    assert [got[k]["labels"] for k in (3, 5, 6)] == ["", "", ""] and got[3]["score"] == 0
    assert licenses.license_labels(odd_texts).count() == len(odd_rows)
    assert licenses.license_labels(no_texts).count() == 0


def test_every_license_of_a_text_is_found(spark):
    notices = [text for _, text, _ in licenses.TEMPLATES]
    few = [notices[0], notices[7], "Licensed under CC BY-NC 4.0"]
    rows = [(1, "\n\n".join(notices)), (2, "\n\n".join(few)), (3, " and ".join(notices * 50))]
    # Texts that make the words of short notices common.
    rows += [(k, "licensed under cc by nc sa 4 0 terms"[:20 + k % 17]) for k in range(10, 60)]
    found = licenses.license_labels(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id < 4")
    every = ",".join(sorted({label for label, _, _ in licenses.TEMPLATES}))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == {1: every, 2: "bsd,cc-by-nc,mit", 3: every}


def plain_personal_data(text: str) -> list[tuple[int, int, str]]:
    """The formats by their patterns alone. Slow on long words."""
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    found = []
    for k, (kind, pattern) in enumerate(kinds):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and max(map(int, m.group().split("."))) <= 255
                    or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "card" and 12 <= len(digits) <= 19 and sum(
                        int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0):
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(found)


def test_personal_data_formats(spark, odd_texts, odd_rows, no_texts):
    # Addresses and numbers are made up for the test.
    texts = ["mail a.b+c@x-y.example.com@z.org, @no.no é@b.c 10.0.0.1.2 and 1.2.3.999 1.2.3", "4111 1111-1111 1111 4111111111111112",
             "+1 (555) 010-9999. +49 30 1234567890123456 +1", "1" * 400, "é 4242424242424242 a@b.cc", "", None, "a@b@c.de.f- 001.2.3.4"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in personal_data.personal_data(df).collect():
        plain = plain_personal_data(r["text"] or "")
        assert r["base_sha256"] == sha256(",".join(x[2] for x in plain).encode()).hexdigest(), r["text"]
        assert {x[2] for x in plain} <= set(r["spans"].split(",")) | set() or not plain
        kinds = [x[1] for x in plain]
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [kinds.count(k) for k in range(4)]
    assert personal_data.personal_data(odd_texts).count() == len(odd_rows)
    assert personal_data.personal_data(no_texts).count() == 0


def test_contexts_find_numbers_that_no_format_catches(spark):
    # Card numbers are made up; the last one fails its check digit.
    rows = [(i, f"paid with card {n} today, order 77{i}123 shipped") for i, n in enumerate(
        ["4111111111111111", "4242424242424242", "5555555555554444", "4012888888881881", "4222222222222220", "4111111111111112"])]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    last = found.where("doc_id = 5").first()
    assert (last["n_card"], last["spans"]) == (0, "card:15:31")
    assert personal_data.redact(found).where("doc_id = 5").first()["text"] == "paid with card [CARD] today, order 775123 shipped"


def test_numbers_are_found_however_they_are_grouped(spark):
    # Card and phone numbers are made up; the cards of the later texts fail their check digit.
    cards = ["4111 1111 1111 1111", "4242 4242 4242 4242", "5555 5555 5555 4444", "4012 8888 8888 1881"]
    texts = [f"card {c} ok" for c in cards] + [f"call +1 (743) 555-38{k} now" for k in range(20, 26)]
    wanted = {"card 4111 1111 1111 1112 ok": "card [CARD] ok", "card 4111-1111-1111-1113 12 ok": "card [CARD] 12 ok",
              "call (212) 555-0199 now": "call [PHONE] now", "ring 743 555 3820 or 7": "ring [PHONE] or 7",
              "on 2024-01-15 10:30 lot 1234 5678": "on 2024-01-15 10:30 lot 1234 5678"}
    df = spark.createDataFrame([(t,) for t in [*texts, *wanted]], "text string")
    got = [r["text"] for r in personal_data.redact(personal_data.personal_data(df)).collect()]
    assert set(wanted.values()) <= set(got)


def test_marking_and_redacting_share_one_python_function_per_stage(spark, odd_texts):
    """Each further one would start, and keep, another Python process for every core."""
    redacted = personal_data.redact(personal_data.personal_data(odd_texts)).select("doc_id", "text")
    plan = redacted._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


def test_marked_spans_keep_their_order_and_leave_out_shorter_ones(spark):
    """Made-up numbers: the last one has a wrong digit, starts like a phone number, and has known data around it."""
    cards = [f"4{k}0 0000 0000 000{c}" for k in range(10, 20) for c in range(10)]
    cards = [n for n in cards if personal_data.luhn(n.replace(" ", ""))]
    rows = [(1, f"paid with card {n} today") for n in [*cards, *(f"+1 743 555 38{k}" for k in range(10, 20))]]
    rows.append((99, "mail a@b.example card 4999 9999 99 999991 from 10.0.0.1"))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string")).where("doc_id = 99").first()
    assert found["spans"] == "email:5:16,card:22:41,ip:47:55"


@pytest.mark.parametrize(("written", "same"), [
    ("+1 (743) 555-3824", "7435553824"), ("(743) 555-3824", "7435553824"), ("0049 30 1234567", "301234567"),
    ("030 1234-567", "301234567"), ("+44 (0)20 7946 0000", "2079460000"), ("4111 1111 1111 1112", "4111111111111112"),
    ("0000 0000 0000 0000", "0" * 15), ("10.20.30.40", "10.20.30.40"), ("id-12345", "id-12345")])
def test_numbers_are_the_same_in_any_grouping(written, same):
    assert personal_data.identity(written) == same


def test_long_words_are_candidates():
    word = "id-" + "x" * 100 + "12345"
    assert [(m["start"], m["end"]) for m in personal_data.mentions(f"see {word}.", [])][0] == (4, 4 + len(word))


def test_found_strings_are_marked_everywhere_and_lead_to_more(spark):
    # Card numbers are made up; those from the second line on fail their check digit.
    good = ["4111111111111111", "4242424242424242", "5555555555554444", "4012888888881881", "4222222222222220"] * 2
    bad = ["4111111111111112", "4111111111111113", "4111111111111114"]
    texts = [f"card {c}" for c in good + bad] + [f"konto {c}" for c in bad] + ["konto 4999999999999990", "so 4999999999999990"]
    assert not any(map(personal_data.luhn, [*bad, "4999999999999990"]))
    rows = list(enumerate(texts))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["doc_id"] for r in found.where("spans = ''").collect()} == set()


def test_pages_are_laid_out(spark):
    pages = {
        "<title>t</title><p>One<p>two <b>bold</b>  text<br>next": "One\n\ntwo bold text\nnext",
        "<ul><li>a<li>b<ul><li>c</ul></ul><ol><li>x<li>y</ol>": "- a\n- b\n  - c\n\n1. x\n2. y",
        "<table><tr><th>name<th>n<tr><td>apple<td>1<tr><td>fig<td>20</table>after": "name   n\napple  1\nfig    20\n\nafter",
        "<div hidden>no</div><p style='display: none'>no</p>yes<script>var a='</p>'</script>": "yes",
        "a &amp; b<nav>menu</nav><pre> x\n  y</pre>": "a & b\nmenu\n\n x\n  y",
        "<head><title>T</title><p>Hello": "Hello", "<html><head><meta charset=a> <title>T</title>\nHello <i>you</i>": "Hello you",
        "<head><style>p {}</style><script>1</script></head><body>x": "x",
        "a<svg><title>t</title><defs><text>no</text></defs> no <g><text x=1>Sales <tspan>2024</tspan></text><text>Costs</text></g>"
        "</svg>b": "a\nSales 2024\nCosts\nb", "a<svg><path d=''/></svg> b": "a b",
        "</div></p><td>loose": "loose", "": "", "<": "<",
    }
    df = spark.createDataFrame([*enumerate(pages), (99, None)], "page_id int, html string")
    got = {r["page_id"]: r["visible_text"] for r in html_text.extract_text(df).collect()}
    assert got == {**dict(enumerate(pages.values())), 99: None}


def test_columns_line_up_beside_long_cells():
    long = "a cell of many words that goes on for much longer than its column is wide"
    lines = html_text.visible_text(f"<table><tr><td>{long}<td>1<td>x<tr><td>fig<td>20<td>y</table>").split("\n")
    assert lines[0].index("1") == lines[-1].index("20") and lines[0].index("x") == lines[-1].index("y")
    assert sorted(" ".join(lines).split()) == sorted(f"{long} 1 x fig 20 y".split())
    assert html_text.visible_text(f"<table><tr><td>1<td>{long}</table>") == f"1  {long}"


def test_quality_separates_junk_and_handles_odd_rows(spark, odd_texts, odd_rows, no_texts):
    from tests.llm.conftest import prose
    good = [(i, prose(i, 60), 1) for i in range(60)]
    bad = [(i, " ".join(w + "$$$ ***" for w in prose(i, 60).split()), 0) for i in range(100, 160)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(labelled.where("doc_id % 2 = 0"), dimensions=8, neighbours=5)
    scored = quality.quality_scores(labelled.where("doc_id % 2 = 1"), model)
    assert scored.where("predicted <> quality").count() == 0
    odd = quality.quality_scores(odd_texts, model)
    assert odd.count() == len(odd_rows) and odd.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
    assert quality.quality_scores(no_texts, model).count() == 0
    with pytest.raises(ValueError):
        quality.fit_quality(labelled.limit(0))


def test_sample_is_bounded_and_of_labelled_texts(spark, odd_texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 15)] + [(4, 0), (99, 1), (15, None), (None, 1)], "doc_id long, quality int")
    texts = {r["doc_id"]: r["text"] for r in odd_texts.collect()}
    got = [(r["text"], r["quality"]) for r in quality.labelled_sample(odd_texts, labels, each=4).collect()]
    assert sorted(q for _, q in got) == [0] * 4 + [1] * 4
    assert set(got) <= {(texts[i], i % 2) for i in range(1, 15)}
    assert quality.labelled_sample(odd_texts, labels).count() == 14  # the repeated row and label count once
    plan = quality.labelled_sample(odd_texts, labels)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_held_out_labels_are_predicted(spark, data_dir):
    """Learnt from four fifths of the labels, the scores tell good from bad texts among the others."""
    folder = os.path.join(data_dir, "sf0.1")
    scored = queries.document_quality(spark, folder).where("held_out")
    judged = scored.join(queries.table(spark, folder, "labels"), "doc_id").where("quality is not null")
    good, kept, bad, rejected = judged.selectExpr(
        "count_if(quality = 1)", "count_if(quality = 1 and predicted = 1)", "count_if(quality = 0)", "count_if(quality = 0 and predicted = 0)").first()
    assert good and bad and bad > 100 and kept >= 0.99 * good and rejected >= 0.8 * bad


def test_word_parts_give_the_tokenizers_ids(odd_rows):
    """Made-up words of letters, digits, contractions, accents, special tokens and odd blanks."""
    import random
    import struct

    from forgepulse.llm.word_parts import WordIds
    ids = WordIds(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json"))
    rng = random.Random(4)
    signs = "abzAZ019'!.,-<|>sStTreVmLlD_#éÉß×÷İıſŸÅŉΣ北²́ \x1c\x85 \n"
    made_up = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    texts = [*made_up, *(t or "" for _, t in odd_rows)]
    for text, data in zip(texts, ids(texts), strict=True):
        assert list(struct.unpack(f"<{len(data) // 4}I", data)) == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_any_markup_ends_soon():
    """Made-up broken pages: unknown marked sections, deep nesting, unfinished tags, random markup."""
    import random
    import time
    began = time.process_time()
    assert html_text.visible_text("a<![foo[x]]>b") == "ab" and html_text.visible_text("<![ x]>y") == "y"
    assert html_text.visible_text("<ul><li>x" * 400).count("x") == 400
    assert html_text.visible_text("text " + "<a " * 20_000) == "text"
    assert html_text.visible_text("text " + "<a b='" * 20_001 + ">") == "text"
    rng = random.Random(2)
    pieces = ["<![", "<!", "<!--", "-->", "]]>", "<![CDATA[", "<ul>", "<li>", "</li>", "<table>", "<td>", "<tr>", "</table>", "<p", ">", "'", '"',
              "=", "<svg>", "</", "<?", "&", "&#x", ";", "text", " ", "\n", "<script>", "</script>", "<pre>", "<title>", "<head>", "\x01"]
    for _ in range(3000):
        assert isinstance(html_text.visible_text("".join(rng.choices(pieces, k=rng.randrange(1, 30)))), str)
    assert time.process_time() - began < 20


def test_cells_keep_their_blocks_lists_and_tables():
    page = ("<table><tr><td><ul><li>Home<li>About</ul><td><h1>News</h1><p>First story.</p><p>Second<br>story.</p>"
            "<table><tr><td>a<td>10<tr><td>bcd<td>2</table></table>")
    assert html_text.visible_text(page) == (
        "- Home\n- About\nNews\n\nFirst story.\n\nSecond\nstory.\n\na    10\nbcd  2")
    assert html_text.visible_text("<table><tr><td><p>New<br>York</p><td>1<tr><td>Rome<td>2</table>") == "New York  1\nRome      2"
    assert html_text.visible_text("<table><tr><td><pre>if a:\n  b</pre><td>code</table>") == "if a:\n  b\ncode"
    assert html_text.visible_text("<table><tr><td>x" * 300).split() == ["x"] * 300


def test_repeated_phrases_reject_texts_that_pass_the_base_rule(spark):
    phrase = prose(70, 20)
    rows = [(1, f"{phrase} {prose(71, 160)} {phrase}"), (2, f"{phrase} {prose(72, 400)} {phrase}")]
    got = repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in got.select("doc_id", "base_failed", "kept").orderBy("doc_id").collect()] == [
        (1, False, False), (2, False, True)]
