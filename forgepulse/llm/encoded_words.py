"""Tokenizers applied word by word: exact where a text may be cut, and each word is encoded once.

Both kinds of byte-pair vocabularies used here never merge across white space that follows other
text, so a text may be cut there and its parts encoded alone. Words follow a power law; a task
keeps what it has encoded, and the tokenizer only sees words that are new to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

#: Words that a process remembers at most; beyond it, it starts anew. About 300 MB.
REMEMBERED = 1_500_000
#: Bytes of new words that are encoded in one call.
BATCH_BYTES = 1 << 18


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """The tokenizer of a vocabulary file, without truncation or padding, once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def batches_by_bytes(parts: Iterable[bytes], most: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The parts in lists of about equal bytes; a part that is longer than ``most`` stands alone."""
    batch, size = [], 0
    for part in parts:
        if batch and size + len(part) > most:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += len(part)
    if batch:
        yield batch


class EncodedWords:
    """Encoded forms of words, as ``form`` makes them of a tokenizer's result."""

    def __init__(self, path: str, form: Callable):
        self.tokenizer, self.form, self.known = tokenizer(path), form, {}

    def __call__(self, words: list[bytes]) -> Iterator:
        """The form of each word, in order."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(words)
        for batch in batches_by_bytes(new):
            encoded = self.tokenizer.encode_batch([w.decode() for w in batch], add_special_tokens=False)
            self.known.update(zip(batch, map(self.form, encoded), strict=True))
        return map(self.known.__getitem__, words)


@lru_cache(maxsize=4)
def encoded_words(path: str, form: Callable) -> EncodedWords:
    """Kept per process, so that the tasks that a worker runs in turn share what they know."""
    return EncodedWords(path, form)
