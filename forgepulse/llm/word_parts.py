"""Token ids of words, put together from the parts that a vocabulary splits words into.

Word-end vocabularies split lower-cased words into contractions, runs of letters, single digits and runs
of other characters, and encode each part alone. Texts are full of words that occur once, such as numbers
and identifiers, but their parts recur, so a task encodes few strings and needs little memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from forgepulse.llm.encoded_words import batches_by_bytes, tokenizer

#: How these vocabularies split normalised text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of Latin letters and visible ASCII characters, for which the split is written out below.
#: The others, and those that may hold a special token, are encoded whole.
LETTERS = "a-z\u00df-\u00f6\u00f8-\u017f"
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
#: Words and parts that a process remembers at most; beyond it, it starts anew. About 100 MB.
REMEMBERED = 400_000
#: Bytes of texts whose new words are encoded together.
GROUP_BYTES = 1 << 21


class WordIds:
    """The ids of words as bytes, four for each."""

    def __init__(self, path: str):
        self.tokenizer, self.words, self.parts = tokenizer(path), {}, {}
        self.splits = SPLIT in json.loads(self.tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).values()
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, parts: list[str]) -> None:
        """Encode new parts in one go: blanks part them, and the last id of each is one that ends a word."""
        (encoding,) = self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        self.parts.update((part, data[start:end]) for part, start, end in zip(parts, [0, *ends], ends, strict=False))

    def _whole(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[bytes]) -> None:
        split = {}
        for w in new:
            word = w.decode()
            if self.splits and PLAIN.fullmatch(word) and "<|" not in word:
                split[w] = PARTS.findall(word.lower())
            else:
                self.words[w] = self._whole(w)
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        parts = self.parts
        for batch in batches_by_bytes({p for found in split.values() for p in found if p not in parts}):
            self._encode(batch)
        self.words.update((w, parts[found[0]] if len(found) == 1 else b"".join([parts[p] for p in found]))
                          for w, found in split.items())

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. Texts of a few megabytes share what it costs to learn new words."""
        for group in batches_by_bytes(((t or "").encode() for t in texts), GROUP_BYTES):
            split = [t.split() for t in group]
            new = set().union(*split).difference(self.words)
            if new and len(self.words) + len(new) > REMEMBERED:
                self.words.clear()
                new = set().union(*split)
            self._learn(new)
            known = self.words.__getitem__
            for words in split:
                yield b"".join(map(known, words))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """Kept per process, so that the tasks that a worker runs in turn share what they know."""
    return WordIds(path)
