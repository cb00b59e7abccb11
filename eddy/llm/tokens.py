"""Encode whole texts with a public tokenizer, remembering the pieces already seen.

Both supported tokenizer kinds never join text across the end of a word or of a run of
letters, so a text is cut there and each distinct piece is encoded once per worker. A piece
of letters alone is a single word to them and goes straight to their vocabulary. The ids
are the same as those of encoding the text as a whole.
"""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Unicode white space, which the tokenizers' patterns split at.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Letters that lower-case to one letter and never join with an ASCII character after them.
_LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
_PIECES = re.compile(f" ?+[{_LETTERS}]++(?![^\\x00-\\x7f])|\\n(?![{_SPACE}])"
                     f"|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
_WORD = re.compile(f" ?[{_LETTERS}]+")
# Pieces remembered per worker (about 70 MB); beyond it the memory starts afresh.
REMEMBERED_PIECES = 400_000
# Longer pieces are rare and take much room, so they are encoded each time.
REMEMBERED_LENGTH = 64


def share_tokenizer(spark: SparkSession, file: str, folder: str | None = None) -> Broadcast:
    """Send the tokenizer in ``file`` to the workers (a few megabytes).

    ``folder`` defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a worker process, which keeps its pieces from task to task."""
    return TextEncoder(tokenizer_json)


class TextEncoder(dict):
    """Turns texts into token ids, from the content of a tokenizer file.

    As a dictionary it holds the ids of the pieces seen so far.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._tokenize = self._tokenizer.model.tokenize
        # How a letter and the space before a word look in the vocabulary.
        self._written = {ord(c): self._vocabulary_text(c) for c in map(chr, range(256))
                         if _WORD.fullmatch(c)}
        self._written[ord(" ")] = self._vocabulary_text(" a").removesuffix("a")

    def _vocabulary_text(self, word: str) -> str:
        if self._tokenizer.normalizer is not None:
            word = self._tokenizer.normalizer.normalize_str(word)
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):
            found = [token.id for token in self._tokenize(piece.translate(self._written))]
        else:
            found = self._tokenizer.encode(piece, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """The text's ids (none for a null text) followed by the ``end`` id."""
        parts = list(map(self.__getitem__, _PIECES.findall(text or "")))
        parts.append(end.to_bytes(4, sys.byteorder))
        return np.frombuffer(b"".join(parts), np.uint32)
