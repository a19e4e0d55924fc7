"""Quality rules on text that repeats itself, found with a suffix array over words.

The words of a batch of texts are laid end to end, each text with an alphabet of its own, so that
one suffix array serves the whole batch and no match crosses a text's end. Neighbouring suffixes
delimit the longest-common-prefix intervals; an interval that can't be extended to the left is a
maximal repeated substring. The union of their spans gives the covered fraction of a text, and the
deepest interval its longest repeat. A text is kept if both stay below their limits.

Null and empty texts have no words and fail the base rule for short texts. Repeated rows are
judged alike, each on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "longest_repeat": "long", "covered_fraction": "double",
          "base_failed": "boolean", "kept": "boolean"}
WHITE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
#: Words that are handled in one suffix array; a longer text gets one of its own.
BLOCK_WORDS = 400_000


def suffix_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes``, and for widths 1, 2, 4, ... the rank of each position's
    prefix of that width. Only suffixes that still tie are sorted again."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    ranks = np.empty(n + 1, np.int64)
    ranks[n] = -1
    new = np.r_[True, codes[order][1:] != codes[order][:-1]]
    starts = np.flatnonzero(new)
    ranks[order] = starts[np.cumsum(new) - 1]
    levels, width = [ranks.copy()], 1
    tied = _tied(order, new)
    while tied.size:
        suffixes = order[tied]
        key = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + width, n)] + 1
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[tied] = suffixes
        new = np.r_[True, key[1:] != key[:-1]]
        ranks[suffixes] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        levels.append(ranks.copy())
        width *= 2
        tied = tied[_tied(tied, new)] if len(tied) else tied
    return order, levels


def _tied(places: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Indices of the entries that share their group with another entry."""
    alone = new & np.r_[new[1:], True]
    return np.flatnonzero(~alone)


def repeat_lengths(codes: np.ndarray, min_words: int) -> np.ndarray:
    """For each position, the length of the longest string that starts there and occurs elsewhere
    too: the depth of the deepest prefix interval that holds the suffix. 0 if below min_words."""
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order, levels = suffix_ranks(codes)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for step in range(len(levels) - 1, -1, -1):
        rank, x, y = levels[step], np.minimum(a + common, n), np.minimum(b + common, n)
        common += np.where((rank[x] == rank[y]) & (x < n) & (y < n), 1 << step, 0)
    common[common < min_words] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _block(texts: list[str], window: int, max_fraction: float, max_repeat: int) -> pd.DataFrame:
    words = [t.encode().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    flat = np.fromiter((hash(w) for ws in words for w in ws), np.int64, int(ends[-1])).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = flat ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    longest = repeat_lengths(codes, window)
    # A repeat whose left neighbour starts one that is a word longer isn't maximal: it lies inside.
    maximal = (longest > 0) & (np.r_[0, longest[:-1]] != longest + 1)
    at = np.flatnonzero(maximal)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + longest[at], -1)
    covered = np.r_[0, np.cumsum(np.cumsum(change)[:-1] > 0)]
    repeated = covered[ends] - covered[ends - sizes]
    deepest = np.zeros(len(texts), np.int64)
    np.maximum.at(deepest, owner, longest)
    blanks = np.array([sum(map(t.count, WHITE)) for t in texts], np.int64)
    lines = [[x for x in t.split("\n") if x.strip(WHITE)] for t in texts]
    out = pd.DataFrame({
        "n_words": sizes,
        "word_chars": np.array([len(t) for t in texts], np.int64) - blanks,
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": repeated, "longest_repeat": deepest,
        "covered_fraction": repeated / np.maximum(sizes, 1)})
    out["base_failed"] = (sizes < MIN_WORDS) | (100 * repeated > 30 * sizes)
    out["kept"] = ~out.base_failed & (out.covered_fraction <= max_fraction) & (deepest <= max_repeat)
    return out


def repetition_rules(df: DataFrame, text: str = "text", window: int = 8, max_fraction: float = 0.12,
                     max_repeat: int = 200) -> DataFrame:
    """``df`` with the repetition figures of each text and whether the text is ``kept``.

    window: words that a repeated substring has at least. max_fraction: largest share of a text's
words that maximal repeats may cover; the default is the limit that the published rules of the Gopher
    corpus set for repeated phrases of eight words. max_repeat: words that the longest repeat may have.
: words that the longest repeat may have.
    """
    from forgepulse.llm.columns import attach

    schema = ", ".join(f"{k} {v}" for k, v in FIELDS.items())

    @F.pandas_udf(schema)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, block, size = [], [], 0
            for t in batch:
                t = t or ""
                if block and size + len(t) > 6 * BLOCK_WORDS:
                    blocks.append(_block(block, window, max_fraction, max_repeat))
                    block, size = [], 0
                block.append(t)
                size += len(t)
            if block:
                blocks.append(_block(block, window, max_fraction, max_repeat))
            yield pd.concat(blocks, ignore_index=True) if blocks else pd.DataFrame(columns=[*FIELDS])

    return attach(df, measure(F.col(f"`{text}`")), [*FIELDS])
