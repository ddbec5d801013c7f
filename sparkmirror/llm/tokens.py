"""Encoding whole texts with the ``tokenizers`` library inside Spark tasks.

Real text repeats its words, and these tokenizers never merge across the space between two words.
So a text is cut at its spaces, each distinct word is encoded by the library once per task, and the
text's ids are the concatenation. The result equals encoding the whole text in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word keeps the space before it: byte-level BPE that splits texts by a pattern.
LEADING = "leading"
#: White space separates words and is dropped.
DROPPED = "dropped"

#: The split patterns of the two kinds.
LEADING_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DROPPED_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""

#: Words remembered per Python worker (about 100 MB), those of a library's vocabulary, and the longest of them.
MEMO_WORDS = 400_000
LIBRARY_WORDS = 600_000
MEMO_CHARS = 40

#: Byte-level vocabularies write each byte as a letter: visible Latin-1 characters stand for themselves,
#: the other bytes, in order, for the characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_LETTERS = "".join(chr(b if b in _VISIBLE else 0x100 + _HIDDEN.index(b)) for b in range(256))

_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_SPACE = re.compile(r" (?=\S)")


def byte_letters(text: str) -> str:
    """The UTF-8 bytes of ``text`` as a byte-level vocabulary writes them."""
    return text.encode().decode("latin-1").translate(BYTE_LETTERS)


class WordMemo(dict):
    """Encoded words. It keeps those met first, which include the frequent ones."""

    def __init__(self, encode: Callable[[str], bytes], most: int = MEMO_WORDS):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str):
        out = self.encode(word)
        if len(self) < self.most and len(word) <= MEMO_CHARS:
            self[word] = out
        return out


def words_with_space(text: str) -> list[str]:
    """``text`` cut before each space that a word follows; those spaces themselves are left out."""
    return _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


class WordwiseEncoder:
    """Text to token ids, as little-endian unsigned 32-bit integers. Subclasses encode single pieces."""

    def __init__(self, spaces: str, pattern: str):
        self.leading = spaces == LEADING
        self.split = regex.compile(pattern).findall
        self.words = WordMemo(self.word)
        self.others = WordMemo(self.merge)

    def merge(self, piece: str) -> bytes:
        """Ids of one piece of the split pattern."""
        raise NotImplementedError

    def normal(self, text: str) -> str:
        return text

    def word(self, word: str) -> bytes:
        """Ids of a word, with the space before it where spaces are kept."""
        if self.leading and word[:-1].isalpha() and not word[-1].isalnum():  # as in "word,"
            return self.words[word[:-1]] + self.others[word[-1]]
        text = f" {word}" if self.leading else self.normal(word)
        return self.merge(text) if text[self.leading :].isalpha() else self.pieces(text)

    def pieces(self, text: str) -> bytes:
        """Ids of normal text; the letters of ``word,`` are looked up as ``word``."""
        out = []
        for piece in self.split(text):
            word = piece[self.leading :]
            known = word.isalpha() and (not self.leading or piece[0] == " ")
            out.append(self.words[word] if known else self.others[piece])
        return b"".join(out)

    def __call__(self, text: str) -> bytes:
        if self.leading:
            first, *rest = words_with_space(text)
            return self.pieces(first) + b"".join(map(self.words.__getitem__, rest))
        if text.isascii():
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class TextEncoder(WordwiseEncoder):
    """A vocabulary of the ``tokenizers`` library."""

    def __init__(self, path: str, spaces: str):
        from tokenizers import Tokenizer

        super().__init__(spaces, LEADING_PATTERN if spaces == LEADING else DROPPED_PATTERN)
        self.words = WordMemo(self.word, LIBRARY_WORDS)
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def merge(self, piece: str) -> bytes:
        return b"".join([self.ids[token.id] for token in self.tokenizer.model.tokenize(byte_letters(piece))])

    def normal(self, text: str) -> str:
        return text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)


@cache
def text_encoder(path: str, spaces: str) -> TextEncoder:
    """One encoder per Python worker, shared by the tasks that run in it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return TextEncoder(path, spaces)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, path: str, spaces: str) -> Column:
    """Binary column of the token ids of ``text``, four little-endian bytes each; null counts as empty."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(path, spaces)
        for batch in batches:
            yield pa.array([encoder(t or "") for t in batch.to_pylist()], pa.binary())

    return encode(text)
