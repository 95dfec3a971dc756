"""Byte-level BPE ids of whole texts, by segment."""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

from logsleuth.llm.segments import SegmentCache

#: A space that follows a visible character: the tokenizer's splitting rule always starts a new word there.
WORD_START = re.compile(r"(?<=\S)(?= )")
SPACE_RUN = re.compile(r"\s ")
_WORD, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]*"
#: A word with closing marks, perhaps a line break and the next line's first word: the rule splits it at these places.
WORD_AND_MARKS = re.compile(f"({_WORD})({_MARKS})(?:\n({_WORD})({_MARKS}))?")
#: The vocabulary writes visible Latin-1 bytes as their own characters and the others, in order, from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_NAMES = {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class ByteEncoder:
    """Encoder for a ``tokenizers`` file with a byte-level BPE model, one text at a time.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False)``: the byte-level splitting
    rule keeps a space with the word after it, so cutting before a space that follows a visible
    character never cuts a token.  Special tokens written out in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.spaced = SegmentCache(self._encode_spaced)
        self.openings = SegmentCache(self._encode_word)
        self.marks = SegmentCache(self._encode)
        self.line_break = self._encode("\n")

    def _encode(self, text: str) -> bytes:
        return _to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of letters that the rule keeps together, with or without a space before them."""
        named = word.replace(" ", BYTE_NAMES[0x20]) if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
        return _to_bytes([token.id for token in self.model.tokenize(named)])

    def _encode_spaced(self, segment: str) -> bytes:
        """Ids of a space and the segment after it."""
        parts = WORD_AND_MARKS.fullmatch(segment)
        if parts is None:
            return self._encode(" " + segment)
        word, marks, opening, more = parts.groups()
        ids = self._encode_word(" " + word) if word == segment else self.spaced[word]
        if marks:
            ids += self.marks[marks]
        if opening:
            ids += self.line_break + self.openings[opening]
            if more:
                ids += self.marks[more]
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if SPACE_RUN.search(text):
            words = WORD_START.split(text)
            return b"".join(self.spaced[w[1:]] if w[:1] == " " else self._encode(w) for w in words)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.spaced.__getitem__, rest))


def _to_bytes(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """The worker's encoder for a file; its table of segments lasts as long as the worker."""
    return ByteEncoder(tokenizer_file)
