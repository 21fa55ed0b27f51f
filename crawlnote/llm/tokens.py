"""Exact token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, characters with a token to tokenizers


def words_of(text: str) -> list[str]:
    """Parts of a text between white space as tokenizers see it."""
    if any(map(text.__contains__, SEPARATORS)):
        return re.findall(rf"[\S{SEPARATORS}]+", text)
    return text.split()


class WordEncoder:
    """Encode texts with a tokenizer that never joins across white space.

    Such a tokenizer gives a text the ids of its words, one after the other, so
    the ids are looked up per word.  Words met for the first time are encoded
    together, with a control character between them whose one id marks the
    boundaries; words that hold that character or could hold a special token
    are encoded alone.  At most ``limit`` words are remembered at a time.
    """

    MARK = "\x01"

    def __init__(self, definition: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.words = Tokenizer.from_str(definition), limit, {}
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        alone = [w for w in words if self.MARK in w or "<|" in w]
        if alone:
            for word, found in zip(alone, self.tokenizer.encode_batch(alone, add_special_tokens=False)):
                self.words[word] = np.array(found.ids, "<u4").tobytes()
            words = [w for w in words if w not in self.words]
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            text = f" {self.MARK} ".join(part + [""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.words[word] = data[4 * start:4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [words_of(text) for text in texts]
        new = [w for w in set().union(*split) if w not in self.words]
        if len(self.words) + len(new) > self.limit:
            self.words.clear()
            new = list(set().union(*split))
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@lru_cache(1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(definition)


def shared_definition(spark: SparkSession, path: str | None = None):
    """Broadcast a tokenizer file (a few MB) to the executors.  ``path`` defaults
    to the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def in_parts(texts: list[str], size: int = 2_000_000):
    """Slices of ``texts`` with about ``size`` characters each, one text at least."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, texts[start:i]
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, texts[start:]
