"""SentencePiece BPE encoding and decoding in linear time.

For a fixed merge table every prefix of a text ends, in its own BPE encoding, with exactly
one token.  The encoder finds that token for each prefix in turn: an automaton lists the
vocabulary pieces ending at a position, and the one that is compatible with the last token
of the prefix before it is the answer.  The ids are then read backwards from the end.  Two
adjacent tokens are compatible when BPE, run over their joined text, would return the same
two tokens; that is decided from the merges that form them.

No piece has a space after another character, so a text is cut before each run of spaces
and equal segments are encoded once per worker.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.llm.segments import SegmentCache

SPACE = "▁"
NEVER = float("inf")

# An undecodable byte becomes one replacement character, and decoding goes on after it.
codecs.register_error("piece_codec.each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.end_id = model.eos_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.decoded = [self.pieces[i].replace(SPACE, " ").encode() for i in ids]
        for i in special:
            self.decoded[i] = b""
        for value, i in self.byte_ids.items():
            self.decoded[i] = bytes([value])
        self.decoded[model.unk_id()] = " ⁇ ".encode()
        self.id_of = {self.pieces[i]: i for i in ids if i not in special}
        #: Ids of the pieces made of spaces alone, by length; they merge after all others, from the left.
        self.space_ids = {len(p): i for p, i in self.id_of.items() if not p.strip(SPACE)}
        #: Merge order of each piece; single characters are there from the start.
        self.rank = [-1.0 if len(self.pieces[i]) == 1 else -model.get_score(i) for i in ids]
        self.parts: dict[int, tuple[int, int]] = {}
        self._learn_merges()
        self.length = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            if len(piece) == 1 or i in self.parts and piece.strip(SPACE):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.cache = SegmentCache(lambda segment: array("i", self.encode_segment(segment)).tobytes())

    def _learn_merges(self) -> None:
        """Find for each piece the two pieces whose merge forms it, in merge order."""
        words = (i for piece, i in self.id_of.items() if len(piece) > 1 and piece.strip(SPACE))
        for i in sorted(words, key=self.rank.__getitem__):
            piece = self.pieces[i]
            for cut in range(1, len(piece)):
                left, right = self.id_of.get(piece[:cut]), self.id_of.get(piece[cut:])
                if left is None or right is None or max(self.rank[left], self.rank[right]) >= self.rank[i]:
                    continue
                if self._compatible(left, right, self.rank[i]):
                    self.parts[i] = (left, right)
                    break

    def _edge(self, piece: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that once stood at a piece's right (1) or left (0) edge, each with the merge that ended it."""
        ended = NEVER
        while piece is not None:
            yield piece, ended
            ended = self.rank[piece]
            piece = self.parts[piece][side] if piece in self.parts else None

    def _compatible(self, left: int, right: int, before: float = NEVER) -> bool:
        """Whether no merge earlier than ``before`` joins tokens across the border of two pieces."""
        for a, a_ended in self._edge(left, 1):
            for b, b_ended in self._edge(right, 0):
                if self.rank[a] >= b_ended or self.rank[b] >= a_ended:
                    continue  # they never stood there together
                joined = self.id_of.get(self.pieces[a] + self.pieces[b])
                if joined in self.space_ids.values():
                    continue
                # Of equal merges the leftmost comes first: one inside the left piece wins, one inside the right loses.
                if joined is not None and self.rank[joined] < min(a_ended, before) and self.rank[joined] <= b_ended:
                    return False
        return True

    def encode_segment(self, segment: str) -> list[int]:
        """Ids of a text in which spaces are already written as U+2581."""
        last: list[int | None] = [None] * len(segment)
        fits, length = self.fits, self.length
        for end, piece in self.automaton.iter(segment):
            if last[end] is not None:
                continue
            start = end - length[piece]
            before = last[start] if start >= 0 else None
            if before is not None:
                ok = fits.get((before, piece))
                if ok is None:
                    if len(fits) >= 2_000_000:
                        fits.clear()
                    ok = fits[before, piece] = self._compatible(before, piece)
                if not ok:
                    continue
            last[end] = piece
        ids: list[int] = []
        at = len(segment) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:
                ids.extend(self.byte_ids[b] for b in reversed(segment[at].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= length[piece]
        ids.reverse()
        if segment.startswith(SPACE * 2):
            spaces = next((k for k, i in enumerate(ids) if i != self.space_ids[1]), len(ids))
            ids[:spaces] = self._encode_spaces(spaces)
        return ids

    def _encode_spaces(self, count: int) -> list[int]:
        """Merge single spaces, the leftmost possible pair first."""
        merged: list[int] = []
        for _ in range(count):
            merged.append(1)
            while len(merged) > 1 and merged[-2] + merged[-1] in self.space_ids:
                merged[-2:] = [merged[-2] + merged[-1]]
        return [self.space_ids[n] for n in merged]

    def encode(self, text: str) -> array:
        """Ids of a whole text, followed by the end id."""
        ids = array("i")
        if text:
            segments = text.replace(SPACE, " ").split(" ")
            if "" in segments:  # runs of spaces stay with the word after them
                segments = list(_with_spaces(segments))
            ids.frombytes(b"".join(map(self.cache.__getitem__, [SPACE + s for s in segments])))
        ids.append(self.end_id)
        return ids

    def decode(self, ids) -> str:
        """Text of a list of ids; the space put before the first word is taken off again."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "piece_codec.each_byte")
        first = next((i for i in ids if self.decoded[i]), self.end_id)
        return text[1:] if self.pieces[first].startswith(SPACE) else text


def _with_spaces(segments: list[str]) -> Iterator[str]:
    spaces = 0
    for segment in segments[:-1]:
        if segment:
            yield SPACE * spaces + segment
            spaces = 0
        else:
            spaces += 1
    yield SPACE * spaces + segments[-1]


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each row's whole text and decode the ids again.

    Returns one row per input row with ``key``, ``ids`` (array of int, closed by the end id) and
    ``decoded`` (the text that the ids stand for).  A null text counts as empty and gives the end id
    alone.  Repeated rows and null keys are kept as they are; other columns are ignored, whatever
    their names.  ``model_file`` must be readable on every executor.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([
        T.StructField("key", rows.schema["key"].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids, offsets, texts = array("i"), [0], []
                for text in batch.column("text").to_pylist():
                    own = codec.encode(text)
                    texts.append(codec.decode(own))
                    ids.extend(own)
                    offsets.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]))
                yield pa.RecordBatch.from_arrays([batch.column("key"), lists, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
