"""Token ids of texts, computed inside Spark tasks with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterable
from functools import cache
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

_KEPT_PIECES = 1 << 20
_MARKS = string.punctuation
# Byte-level vocabularies write each byte as a letter: printable Latin-1 as itself, the others from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def _is_regular(piece: str) -> bool:
    return bool(piece) and not (piece[0].isspace() or piece[-1].isspace())


class TextEncoder:
    """Turns texts into token ids, packed as little-endian unsigned 32-bit integers.

    A byte-level vocabulary never joins characters across a single space
    between two words, so a text's ids are those of its space-separated
    pieces, one after another. A special token's text, such as <|endoftext|>,
    gets that token's id, as the library has it by default. The ids of the first million pieces seen are
    kept, which spares most of the encoding; memory stays under about 250 MB
    a worker.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._kept: dict[str, bytes] = {}
        self._kept_marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _marks(self, marks: str) -> bytes:
        if len(marks) > 3:
            return self._ids([marks])[0]
        if marks not in self._kept_marks:
            (self._kept_marks[marks],) = self._ids([marks])
        return self._kept_marks[marks]

    def _new_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of each piece with a space before it."""
        found, others, merge = {}, [], self._tokenizer.model.tokenize
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            if word.isalpha():  # letters, then marks: the vocabulary's merges apply to each on its own
                marks = piece[len(word) :]
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = array("I", [t.id for t in merge(_BYTE_LETTERS[32] + word)]).tobytes()
                found[piece] = ids + self._marks(marks) if marks else ids
            else:
                others.append(piece)
        found.update(zip(others, self._ids([" " + p for p in others])))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        return [ids for at in range(0, len(texts), 256) for ids in self._encode_some(texts[at : at + 256])]

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        new = set(filterfalse(self._kept.__contains__, chain.from_iterable(split)))
        if not all(map(_is_regular, new)):  # some text has other white space next to a space
            split = [p if all(map(_is_regular, p)) else _WORD_GAP.split(t) for p, t in zip(split, texts)]
            new = set(filterfalse(self._kept.__contains__, chain.from_iterable(split)))
        kept, before = self._kept, len(self._kept)
        kept.update(self._new_pieces(new))
        firsts = self._ids([p[0] for p in split])
        ids = [first + b"".join(map(kept.__getitem__, p[1:])) for first, p in zip(firsts, split)]
        for piece in new:
            if before > _KEPT_PIECES or len(piece) > 64 or not _is_regular(piece):
                del kept[piece]
        return ids


@cache
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    return TextEncoder(path)
