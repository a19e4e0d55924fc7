"""Licence scan with a positional index of the licence texts' rare words.

Word frequencies over all texts tell which words of the licence texts are rare. Each template is
looked up by its own rarest words, so many that no text can hold the template without some of them.
Hits that agree on the relative position line the text up with a template. A template counts if
enough of its weight lines up and its mandatory phrases stand there word for word.

A null text counts as empty: no words, no labels, score 0. Repeated rows get equal results and count
as often as they occur in the word frequencies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach

#: Names whose mention alone labels a text.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}
#: Label, passage of the licence or of its usual notice, and phrases that must stand in it.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
     ["free of charge", "without restriction"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     ["except in compliance with the license"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation", ["gnu general public license"]),
    ("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
     ["gnu lesser general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ["source and binary forms", "with or without modification"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution 4 0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["unencumbered software", "public domain"]),
]
FIELDS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
#: Lower-cases A-Z and blanks every ASCII character but digits and letters.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def _phrase_starts(words: list[bytes], phrase: bytes) -> Iterator[int]:
    parts = phrase.split()
    at = -1
    for _ in range(words.count(parts[0])):
        at = words.index(parts[0], at + 1)
        if words[at:at + len(parts)] == parts:
            yield at


class Index:
    """Where the rarest words of each template stand, and how much each word weighs."""

    def __init__(self, templates, frequencies: dict[bytes, int], total: int, coverage: float):
        self.labels = [label for label, _, _ in templates]
        self.texts = [words_of(text) for _, text, _ in templates]
        self.keys = [[b" ".join(words_of(k)) for k in keys] for _, _, keys in templates]
        self.idf = {w: log((total + 1) / (frequencies.get(w, 0) + 1)) + 0.01 for t in self.texts for w in t}
        self.weight = [sum(map(self.idf.get, t)) for t in self.texts]
        self.coverage = coverage
        self.postings = defaultdict(list)
        #: Weight of looked-up words that lines up wherever a template is covered.
        self.least = []
        for k, t in enumerate(self.texts):
            missing, held = (1 - coverage) * self.weight[k], 0.0
            for w in sorted(set(t), key=lambda w: (-self.idf[w], w)):
                if held >= missing + 0.2 * self.weight[k]:
                    break
                places = [at for at, other in enumerate(t) if other == w]
                self.postings[w] += [(k, at) for at in places]
                held += self.idf[w] * len(places)
            self.least.append(held - missing - 1e-9)

    def matches(self, words: list[bytes], slack: int) -> Iterator[tuple[str, float]]:
        """Labels of the templates that the text holds, with the share of their weight that lines up."""
        lined_up = defaultdict(float)
        if not self.postings.keys().isdisjoint(words):
            for at, w in enumerate(words):
                for k, place in self.postings.get(w, ()):
                    for shift in range(at - place - slack, at - place + slack + 1):
                        lined_up[k, shift] += self.idf[w]
        best = defaultdict(float)
        for (k, shift), weight in lined_up.items():
            if weight < self.least[k]:
                continue
            text, low = self.texts[k], max(0, shift - slack)
            region = words[low:max(0, shift) + len(text) + slack]
            near = defaultdict(list)
            for i, w in enumerate(region):
                near[w].append(low + i)
            share = sum(self.idf[w] for i, w in enumerate(text)
                        if any(abs(at - i - shift) <= slack for at in near.get(w, ()))) / self.weight[k]
            joined = b" " + b" ".join(region) + b" "
            if share >= self.coverage and all(b" " + key + b" " in joined for key in self.keys[k]):
                best[self.labels[k]] = max(best[self.labels[k]], share)
        yield from best.items()


def license_labels(df: DataFrame, text: str = "text", templates=TEMPLATES, coverage: float = 0.8,
                   slack: int = 3) -> DataFrame:
    """``df`` with the number and places of licence names, the labels found and a score.

    coverage: share of a template's weight that has to line up, within ``slack`` words.
    """
    vocabulary = {w for _, t, _ in templates for w in words_of(t)}

    @F.pandas_udf("array<string>")
    def licence_words(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in vocabulary.intersection(words_of(t))] for t in texts])

    # One row per licence word, however many texts there are; "" counts the texts.
    counted = (df.select(F.explode(F.concat(F.array(F.lit("")), licence_words(F.col(f"`{text}`")))).alias("word"))
               .groupBy("word").count().collect())
    frequencies = {r["word"].encode(): r["count"] for r in counted}
    index = Index(templates, frequencies, frequencies.pop(b"", 0), coverage)

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = words_of(t)
            starts = [(at, label) for phrase, label in PHRASES.items() for at in _phrase_starts(words, phrase)]
            named = {label for _, label in starts}
            found = dict(index.matches(words, slack))
            places = [at for at, _ in starts]
            rows.append((len(words), len(starts), min(places, default=None), max(places, default=None),
                         ",".join(sorted(named)), ",".join(sorted(named | found.keys())),
                         min(1.0, max([0.5 * bool(named), *found.values()]))))
        out = pd.DataFrame(rows, columns=FIELDS)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return attach(df, scan(F.col(f"`{text}`")), FIELDS)
