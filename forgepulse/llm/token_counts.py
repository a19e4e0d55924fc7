"""Exact token counts of texts under a byte-pair vocabulary.

An Arrow-fed function gets texts in batches, cuts them where the vocabulary's split rule is certain
to cut as well (before white space that follows other text), encodes the distinct parts in batches
of about equal bytes and returns lengths only: no ids leave the function. A long text is therefore
never encoded as a whole, and its cost is that of its parts.

A null text counts as empty: no bytes, no tokens. Strings of special tokens inside a text are read
as the vocabulary file says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.columns import attach
from forgepulse.llm.encoded_words import encoded_words

PART = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: White space beyond ASCII, or that not every library counts as such. A run that mixes it with
#: blanks belongs together, so texts that hold it are cut only after a printable ASCII character.
ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]")
CAREFUL_PART = re.compile(rb"(?<=[!-~])(?=[\t-\r ])")


def parts(text: str) -> list[bytes]:
    """The text cut at places where no token can span the cut."""
    raw = text.encode()
    return CAREFUL_PART.split(raw) if ODD_SPACE.search(text) else PART.findall(raw)


def _length(encoding) -> int:
    return len(encoding.ids)


def _blocks(texts: pd.Series, most: int = 1 << 21) -> Iterator[list[str]]:
    block, size = [], 0
    for t in texts:
        t = t or ""
        if block and size + len(t) > most:
            yield block
            block, size = [], 0
        block.append(t)
        size += len(t)
    if block:
        yield block


def token_counts(df: DataFrame, vocabulary: str, text: str = "text", limit: int = 512) -> DataFrame:
    """``df`` with each text's ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    vocabulary: path of a tokenizer file that every executor can open.
    """

    @F.pandas_udf("n_bytes long, n_tokens long, over_limit boolean")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lengths = encoded_words(vocabulary, _length)
        for batch in batches:
            rows = []
            for block in _blocks(batch):
                cut = [parts(t) for t in block]
                counted = lengths([p for ps in cut for p in ps])
                for ps in cut:
                    n = sum(next(counted) for _ in ps)
                    rows.append((sum(map(len, ps)), n, n > limit))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "over_limit"])

    return attach(df, count(F.col(f"`{text}`")), ["n_bytes", "n_tokens", "over_limit"])
