"""Tokenizers as tasks use them: ids of texts, and the bytes that each id stands for.

A tokenizer is made from the bytes of its file, so that only the driver has to reach
the file; ``tokenizer_file`` reads it there.
"""

from __future__ import annotations

import json
import os
import re

#: How byte-level vocabularies write white space and words apart.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of this length overflows the stack of the fast encoder's splitter.
LONG_SPACE = re.compile(r"\s{1000}")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for code points from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` JSON file. Special tokens are plain text here.

    ``tiktoken`` encodes with the same vocabulary several times faster; texts with very long
    white space go through ``tokenizers`` itself.
    """

    def __init__(self, model: bytes):
        import tiktoken

        spec = json.loads(model)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        joined = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if joined != sorted(joined):
            raise ValueError("the ids of this vocabulary don't follow the order of its merges")
        plain = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in [*plain.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = token
        self._file = model
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=plain, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._slowly(text) if LONG_SPACE.search(text) else self._encoding.encode_ordinary(text) for text in texts]

    def _slowly(self, text: str) -> list[int]:
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self._file)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A ``sentencepiece`` model; it puts a space before each text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self.token_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, self._model.id_to_piece(list(ids)), strict=True)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)
