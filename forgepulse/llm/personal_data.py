"""Personal data in text: fixed formats, and identifiers found by bootstrapped contexts.

Addresses, card and phone numbers of known formats are the seeds. The word before a seed and its
shape (digits and letters by run length) form a lexical pattern. Numbers count by their digits,
however they are grouped, and phone numbers without their country code. Patterns and the strings they
extract make a bipartite graph, which Spark scores in turns: a pattern is as good as the share of
known personal data among what it extracts, and a string as good as the patterns that extract it.
Strings of patterns with high confidence become known themselves, such as a card number with a wrong
digit. They support further patterns until no new string turns up, and all their mentions are marked.

A null text counts as empty and has no spans. Spans count code points, end exclusive. Repeated rows
get equal results, and the graph counts them as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.sources import sinks

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never starts inside a run of digits, so the look-behind only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may be identifiers have five digits or more: words, and digit groups in a row.
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
GROUP = re.compile(r"(?<!\w)(?<![0-9][:/,])[0-9]+(?!\w|[:/,][0-9])")
LEAST_DIGITS = 5
#: No format has more digits, so no longer row of groups can be like a seed.
MOST_DIGITS = 19
#: Shorter strings, such as dates, mean other things elsewhere: they are the same only after the same word.
DISTINCT = 9
BETWEEN = " ().+-"
SEPARATORS = str.maketrans("", "", BETWEEN)
COUNTRY = re.compile(r"(?:\+|00(?=[1-9][0-9]{8,14}$))(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})")
FIELDS = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
ROUNDS = 3


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    odd = sum(int(d) for d in digits[::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Searched from each @ outwards, which is linear however long the words are."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all data in fixed formats, sorted."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().translate(SEPARATORS)
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(m.group().translate(SEPARATORS)) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def shape(word: str) -> str:
    """Runs of digits and letters by their lengths, other characters as they are."""
    runs = re.finditer(r"[0-9]+|[^\W\d_]+|.", word)
    return "".join(f"{'9' if m.group()[0].isdecimal() else 'a'}{len(m.group())}" if m.group()[0].isalnum()
                   else m.group() for m in runs)


def identity(found: str) -> str:
    """What all ways to write a number have in common: its digits without country code and the zero
    that replaces it. Other strings stand for themselves."""
    digits = found.translate(SEPARATORS)
    if not (digits.isascii() and digits.isdecimal()) or IP.fullmatch(found):
        return found
    if m := COUNTRY.match("+" * found.startswith("+") + digits):
        digits = digits[m.end() - found.startswith("+"):]
    return digits.removeprefix("0")


def number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Each row of neighbouring digit groups that may be a number of its own."""
    groups = [m.span() for m in GROUP.finditer(text)]
    for k, (start, _) in enumerate(groups):
        digits, last = 0, start
        for s, e in groups[k:k + MOST_DIGITS]:
            digits += e - s
            if digits > MOST_DIGITS or text[last:s].strip(BETWEEN):
                break
            last = e
            if digits >= LEAST_DIGITS:
                opened = start - (text[start - 1:start] == "(" and ")" in text[start:e])
                yield opened - (text[opened - 1:opened] == "+"), e


def word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Words with enough digits, without the punctuation around them."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if sum(c.isdecimal() for c in text[start:end]) >= LEAST_DIGITS:
            yield start, end


def _short(name: str) -> str:
    """Long names by their checksum, so that none is cut."""
    return name if len(name) <= 120 else sha256(name.encode()).hexdigest()


def mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known data and other candidates with the pattern around them; kind is null for the latter."""
    spans = [(s, e, KINDS[k]) for s, k, e in known]
    at, reach = 0, 0
    for start, end in sorted({*word_spans(text), *number_spans(text)}):
        while at < len(known) and known[at][0] <= start:
            reach = max(reach, known[at][2])
            at += 1
        if reach <= start and (at == len(known) or known[at][0] >= end):
            spans.append((start, end, None))
    for start, end, kind in spans:
        before = text[max(0, start - 40):start].split()
        word = before[-1].lower().strip(".,;:!?\"'#*$%&|") if before else "^"
        instance = identity(text[start:end])
        pattern = f"{word} {shape(instance)}"
        if len(instance) < DISTINCT:
            instance = f"{word} {instance}"
        yield {"start": start, "end": end, "kind": kind, "pattern": _short(pattern), "instance": _short(instance)}


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def _span(start: Column, kind: Column, end: Column) -> Column:
    """A span that sorts by its start, then by its kind as listed in ``KINDS``."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), kind)
    return F.struct(start.alias("start"), order.alias("order"), end.alias("end"), kind.alias("kind"))


def known_strings(found: DataFrame, confidence: float, support: int, smoothing: float = 1.0) -> DataFrame:
    """The ``kind`` of each ``instance`` that is personal data, from rows of mentions: those that a
    format has caught anywhere, and those that good patterns extract.

    Edges are summed before any join, so a pattern or string that holds a large share of all rows
    is one row per task when it is shuffled.
    """
    spark = found.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return sinks.materialize(df, spark, sinks.fresh_location(spark, "context_graph"))

    edges = written(found.groupBy("pattern", "instance").agg(
        F.count("*").alias("n"), F.count("kind").alias("known"), F.max("kind").alias("kind")))
    strings = written(edges.where("known > 0").groupBy("instance").agg(F.max("kind").alias("kind")))
    while True:
        # Known strings are worth 1 throughout; the others start at 0 and follow their patterns.
        graph = edges.drop("known", "kind").join(strings, "instance", "left")
        worth = None
        for _ in range(ROUNDS):
            scored = graph.withColumn("worth", F.lit(0.0)) if worth is None else graph.join(worth, "instance", "left")
            value = F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("worth"))
            patterns = scored.groupBy("pattern").agg(
                (F.sum(F.col("n") * value) / (F.sum("n") + smoothing)).alias("confidence"),
                F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("support"),
                F.mode("kind", True).alias("kind")).where("support > 0 or confidence > 0")
            worth = (graph.where("kind is null").join(patterns.select("pattern", "confidence"), "pattern", "left")
                     .groupBy("instance").agg((F.sum(F.col("n") * F.coalesce("confidence", F.lit(0.0)))
                                               / F.sum("n")).alias("worth")))
        good = patterns.where((F.col("confidence") >= confidence) & (F.col("support") >= support))
        more = written(graph.where("kind is null").drop("kind").join(good, "pattern")
                       .groupBy("instance").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))
        if more.isEmpty():
            # Only strings with mentions that no format has caught are of use to the caller.
            return edges.where("n > known").select("instance").distinct().join(strings, "instance")
        strings = written(strings.unionByName(more))


def personal_data(df: DataFrame, text: str = "text", keep: list[str] | None = None, confidence: float = 0.6,
                  support: int = 3) -> DataFrame:
    """``df`` with counts of known data per kind, a checksum of their spans, and all ``spans``.

    keep: input columns to return (all by default); without the text, nothing of its size is
    written. confidence, support: what a pattern needs to make the strings it extracts known.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
                  "_found array<struct<start int, end int, kind string, pattern string, instance string>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            known = known_spans(t := t or "")
            kinds = [k for _, k, _ in known]
            rows.append((*map(kinds.count, range(4)), sha256(_joined(known).encode()).hexdigest(), _joined(known),
                         list(mentions(t, known))))
        return pd.DataFrame(rows, columns=[*FIELDS, "_found"])

    spark = df.sparkSession
    keep = df.columns if keep is None else keep
    table = attach(df, find(F.col(f"`{text}`")), [*FIELDS, "_found"])
    taken = {f.lower() for f in FIELDS}
    table = table.select(F.monotonically_increasing_id().alias("_row"),
                         *[F.col(f"`{c}`") for c in keep if c.lower() not in taken], *FIELDS, "_found")
    table = sinks.materialize(table, spark, sinks.fresh_location(spark, "personal_data"))
    found = table.select("_row", F.inline("_found"))
    strings = known_strings(found, confidence, support)
    # Of what the strings mark, spans within a longer one are left out.
    earlier = Window.partitionBy("_row").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    more = (found.where(F.col("kind").isNull()).drop("kind").join(strings, "instance")
            .withColumn("_reach", F.max("end").over(earlier)).where("_reach is null or end > _reach")
            .groupBy("_row").agg(F.collect_list(_span(F.col("start"), F.col("kind"), F.col("end"))).alias("_more")))
    # Spark merges the spans itself: a second Python function in one stage would double its Python processes.
    part = lambda span, n: F.split_part(span, F.lit(":"), F.lit(n))
    listed = F.transform(F.filter(F.split("spans", ","), lambda x: x != ""),
                         lambda x: _span(part(x, 2).cast("int"), part(x, 1), part(x, 3).cast("int")))
    merged = F.transform(F.array_sort(F.concat(listed, "_more")), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    joined = table.join(more, "_row", "left").withColumn(
        "spans", F.when(F.col("_more").isNull(), F.col("spans")).otherwise(F.array_join(merged, ",")))
    return joined.drop("_row", "_found", "_more")


def redact(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """The text with each span replaced by its kind in capitals; overlapping spans merge."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, listed in zip(texts, found, strict=True):
            if t and listed:
                parts, at = [], 0
                for s, e, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in listed.split(","))):
                    if s >= at:
                        parts += [t[at:s], f"[{kind.upper()}]"]
                    at = max(at, e)
                t = "".join(parts) + t[at:]
            out.append(t)
        return pd.Series(out, dtype=object)

    return df.withColumn(text, replaced(F.col(f"`{text}`"), F.col(f"`{spans}`")))
