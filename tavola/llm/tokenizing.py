"""Turning whole texts into token ids with the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

from tokenizers import Tokenizer

# Unicode white space, as the byte-level splitting rule of these vocabularies sees it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Every token lies within one of these pieces, whatever stands beside it.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Without these, single spaces and line feeds are all that parts the pieces.
_RARE_SPACES = ("  ", " \n", "\n ", "\n\n", "\0", *"\t\x0b\x0c\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000",
                *map(chr, range(0x2000, 0x200B)))
# Latin letters at the start of a piece, and what follows them if that is certain to start a new token.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-@\[-`{-~].*)?", re.DOTALL)
# Pieces whose ids are kept per Python worker, about 100 MB.
_KEPT_PIECES = 400_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte.

    Printable characters of Latin-1 stand for themselves; all other bytes, in order, for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in plain)
    return {byte: 256 + i for i, byte in enumerate(others)}


class TextEncoder(dict):
    """Encodes texts with a byte-level BPE vocabulary, remembering the ids of frequent pieces.

    Ids equal those of encoding the whole text without special tokens: names
    of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        word = _WORD.fullmatch(piece)
        if word and word[2]:
            ids = self[word[1]] + self[word[2]]
        elif word:
            # One word needs no splitting, so the vocabulary's model can take it as it is.
            letters = piece.encode().decode("latin-1").translate(self._letters)
            ids = array("I", [token.id for token in self._tokenizer.model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(self) < _KEPT_PIECES:
            self[piece] = ids
        return ids

    def __call__(self, text: str | None) -> bytes:
        """The ids as 32-bit integers in native byte order; none for a null or empty text."""
        if not text:
            return b""
        if any(space in text for space in _RARE_SPACES):
            pieces = _PIECES.findall(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join([self[piece] for piece in pieces])


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and vocabulary."""
    return TextEncoder(path)
