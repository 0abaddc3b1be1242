"""Token ids of whole texts, one vocabulary lookup per word.

The tokenizers served here lower-case, drop white space and never merge across
it, so a text's ids are its words' ids in a row. Prose repeats its words, and a
memo of word ids is several times faster than encoding every text from scratch.
The memo is emptied when full, which costs time but changes no result.
"""

from __future__ import annotations

import os
from array import array
from functools import cache
from unicodedata import normalize

import numpy as np
import regex

#: About 150 MB.
MEMO_WORDS = 800_000
#: What the tokenizer treats as one piece before it looks up its vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def tokenizer_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or the file ``name`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte:
    itself if it is printable Latin-1, else the next free letter from 256 on."""
    letters, free = [], 256
    for b in range(256):
        printable = 33 <= b <= 126 or 161 <= b <= 255 and b != 173
        letters.append(chr(b if printable else free))
        free += not printable
    return dict(enumerate(letters))


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer that splits at white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._memo: dict[bytes, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        #: Narrowest unsigned type that holds every id.
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._code = self.dtype.char

    def _piece(self, piece: str) -> bytes:
        if piece not in self._pieces:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self._letters)
            self._pieces[piece] = array(self._code, [t.id for t in self._model.tokenize(spelled)]).tobytes()
        return self._pieces[piece]

    def _ids(self, word: bytes) -> bytes:
        if word.isalpha():
            return self._piece(word.lower().decode())
        text = normalize("NFC", word.decode())
        if b"<|" in word or not text.isprintable():  # special tokens and control characters
            return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        lower = "".join(map(str.lower, text)) if "Σ" in text else text.lower()  # lower case knows no word ends
        return b"".join(map(self._piece, PIECES.findall(lower)))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or blank text."""
        words = (text or "").encode().split()
        memo = self._memo
        if len(memo) + len(self._pieces) > MEMO_WORDS:
            memo.clear()
            self._pieces.clear()
        for word in set(words).difference(memo):
            memo[word] = self._ids(word)
        return np.frombuffer(b"".join(map(memo.__getitem__, words)), self.dtype)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for ``path``, whose memo later tasks use on."""
    return WordEncoder(path)
