"""Two tokenizers that cut the same bytes differently, and the bytes of their tokens."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Where byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters for themselves, the others for code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Spelling:
    """What the tokens of a vocabulary stand for, given as ``tokens`` by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(tokens), "uint8")

    def texts(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each text, joined from its tokens."""
        flat = np.concatenate(ids)
        sizes = self.sizes[flat]
        ends = np.cumsum(sizes)
        data = self.joined[np.arange(sizes.sum()) + np.repeat(self.starts[flat] - ends + sizes, sizes)].tobytes()
        stops = np.concatenate([[0], ends])[np.cumsum([len(x) for x in ids])].tolist()
        return [data[i:j] for i, j in zip([0, *stops], stops)]


class ByteLevelTokenizer:
    """Ids by a byte-level vocabulary whose ids rise in the order of its merges."""

    def __init__(self, definition: str):
        import tiktoken

        letters = byte_letters()
        content = json.loads(definition)
        special = {t["content"] for t in content["added_tokens"] if t["special"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.definition = definition
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.spelling = Spelling(self.bytes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self.coder.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # too much white space in a row for its regular expressions
            from tokenizers import Tokenizer

            slower = Tokenizer.from_str(self.definition)
            slower.encode_special_tokens = True
            return np.array(slower.encode(text, add_special_tokens=False).ids, "uint32")


class PieceTokenizer:
    """Ids by a piece vocabulary that puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.coder.id_to_piece(i)) for i in range(self.coder.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]
        self.spelling = Spelling(self.bytes)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, "int64") for ids in self.coder.encode(texts, num_threads=1)]


@lru_cache(1)
def both(definition: str, model: bytes) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """The tokenizers of this worker process, kept from task to task."""
    return ByteLevelTokenizer(definition), PieceTokenizer(model)


def read_files(folder: str | None = None) -> tuple[str, bytes]:
    """Both vocabulary files in ``folder`` (default: the one ``TOKENIZER_DIR`` names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()
