"""Token ids of whole texts with the ``tokenizers`` library, each distinct word encoded once per task.

A BPE tokenizer splits a text into pieces before it merges, and always splits
where white space follows another character.  A text can therefore be encoded
word by word, and a word piece by piece: the ids are those of the whole text,
and natural text repeats most of its words and pieces.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from codecs import charmap_decode
from functools import lru_cache
from itertools import chain, count
from operator import attrgetter
from weakref import proxy

# Words that an encoder remembers; beyond it the memory is cleared and filled anew.
REMEMBERED_WORDS = 1_200_000

# How a byte-level tokenizer without a pattern of its own splits a text.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Up to here (Latin letters) words are split into pieces in Python; beyond it the library splits them.
LAST_LATIN = "ɏ"

# White space to Python, but not to the tokenizers.
INFORMATION_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> str:
    """The 256 letters that stand for the bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = set(chain(range(33, 127), range(161, 173), range(174, 256)))
    others = count(256)
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


def split_pattern(definition: str) -> str:
    """The pattern by which a tokenizer definition splits texts into pieces."""
    splitter = json.loads(definition)["pre_tokenizer"]
    for step in splitter.get("pretokenizers", []):
        if step["type"] == "Split":
            return step["pattern"]["Regex"]
    return BYTE_LEVEL_PATTERN


class NoBoundary(Exception):
    """The space after a word is no boundary, as white space beside a space is split as one run."""


class Remembered(dict[str, bytes]):
    """Ids by word or piece; those of a new one are found once."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, text: str) -> bytes:
        found = self[text] = self.find(text)
        return found


ID_OF = attrgetter("id")


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids; for use inside one task.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Special tokens
    in a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.pieces_of = regex.compile(split_pattern(definition)).findall
        self.letters = byte_letters()
        self.lead = " " if self.pieces_of(" a") == [" a"] else ""  # whether a piece keeps the space before it
        encoder = proxy(self)  # so that the memory goes with the encoder
        self.pieces = Remembered(lambda piece: encoder._merged(piece))
        self.words = Remembered(lambda word: encoder._word(word))
        self.line_ends = Remembered(lambda line_ends: encoder._line_ends(line_ends))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, piece: str) -> bytes:
        """Ids of one piece, merged by the library."""
        letters, _ = charmap_decode(piece.encode(), "strict", self.letters)
        return array("I", map(ID_OF, self.merge(letters))).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of the word after a space."""
        if word.isalpha():
            # A run of letters is one piece, and Latin letters are in normal form.
            letters = word if self.tokenizer.normalizer is None else word.lower()
            if word.isascii() or (max(word) <= LAST_LATIN and letters.isalpha()):
                return self._merged(self.lead + letters)
        elif not word or word[-1].isspace():
            raise NoBoundary
        elif word[-1] in ",." and word[:-1].isalpha() and word[-2:-1].lower().isalpha():
            # The mark is a piece of its own.
            return self.words[word[:-1]] + self.pieces[word[-1]]
        elif (end := word.find("\n")) > 0 and not word[end - 1].isspace():
            # The last word of a line, line ends, and the first word of another line.
            start = word[end:].lstrip("\n")
            if not start[0].isspace():
                return self.words[word[:end]] + self.line_ends[word[end : len(word) - len(start)]] + self._text(start)
        return self._text(" " + word)

    def _line_ends(self, line_ends: str) -> bytes:
        """Ids of line ends between two words."""
        return b"".join(map(self.pieces.__getitem__, self.pieces_of(line_ends + "a")[:-1]))

    def _text(self, text: str) -> bytes:
        """Ids of a short text, piece by piece where it has Latin letters only."""
        if text.isascii() and text.isalpha():
            return self.pieces[text if self.tokenizer.normalizer is None else text.lower()]
        if max(text) > LAST_LATIN or not (text.isprintable() or INFORMATION_SEPARATORS.isdisjoint(text)):
            return self._whole(text)
        if self.tokenizer.normalizer:
            text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        return b"".join(map(self.pieces.__getitem__, self.pieces_of(text)))

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null text has none."""
        if not text:
            return b""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()
            self.line_ends.clear()
        words = text.split(" ")
        start = b""
        if self.lead:  # the first word has no space before it
            first = words.pop(0)
            if not first or first[-1].isspace():
                return self._whole(text)
            start = self._text(first)
        try:
            return start + b"".join(map(self.words.__getitem__, words))
        except NoBoundary:
            return self._whole(text)


@lru_cache(maxsize=1)
def kept_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker; later tasks find the words of earlier ones in its memory."""
    return WordEncoder(definition)
