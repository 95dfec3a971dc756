"""Packing token pieces into as few fixed-size sequences as possible.

Only the lengths of the pieces decide how they fit together, and there are at most as many
lengths as a sequence has tokens.  So the search runs on the histogram of lengths, which has
a fixed bound however large the corpus is, and Spark deals the pieces out over the sequences
that it finds.

The search is bin completion: the largest piece left opens a sequence, the undominated ways
to fill the rest of it are tried in order of waste, and a branch is given up once its waste
exceeds what a better solution could have.  Best-fit packing gives the first solution to beat.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.llm.token_pieces import byte_encoder
from logsleuth.session import checkpoint_root

CAPACITY = 2048
END_OF_TEXT = 0
#: Branches tried before the best solution so far is taken.
SEARCH_STEPS = 5_000
#: Pieces numbered together; pieces of one length are spread over as many groups as this asks for.
GROUP_ROWS = 100_000


@dataclass(frozen=True)
class Filling:
    """``repeats`` sequences that all hold pieces of the same lengths (length, how many), largest first."""

    lengths: tuple[tuple[int, int], ...]
    repeats: int


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    by_length = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        by_length[length] = n
    rows = np.concatenate([[0], np.cumsum(by_length)])  # pieces shorter than i
    tokens = np.concatenate([[0], np.cumsum(by_length * np.arange(capacity + 2))])
    half = capacity // 2
    best = 0
    for small in range(half + 1):
        # Pieces over capacity - small stand alone; of the others over half, no two share a sequence.
        alone = rows[-1] - rows[capacity - small + 1]
        large = rows[capacity - small + 1] - rows[half + 1]
        room = large * capacity - (tokens[capacity - small + 1] - tokens[half + 1])
        rest = tokens[half + 1] - tokens[small]
        best = max(best, int(alone + large + max(0, -(-(rest - room) // capacity))))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Put each length, from the largest, into the fullest sequences that still have room for it."""
    open_: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            fits = room // length
            waiting = open_.pop(room)
            while waiting and left:
                filling = waiting.pop()
                full = min(filling.repeats, left // fits)
                parts = [(full, fits)] if full else []
                left -= full * fits
                if left and full < filling.repeats:
                    parts.append((1, left))
                    full, left = full + 1, 0
                for repeats, n in parts:
                    open_.setdefault(room - n * length, []).append(Filling((*filling.lengths, (length, n)), repeats))
                if full < filling.repeats:
                    waiting.append(Filling(filling.lengths, filling.repeats - full))
            if waiting:
                open_.setdefault(room, []).extend(waiting)
            if not left:
                break
        fits = capacity // length
        for repeats, n in ((left // fits, fits), (1, left % fits)):
            if repeats and n:
                open_.setdefault(capacity - n * length, []).append(Filling(((length, n),), repeats))
    return [filling for fillings in open_.values() for filling in fillings]


def _completions(lengths: list[int], counts: dict[int, int], room: int, most_waste: int, limit: int = 64) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` that waste at most ``most_waste``, least waste first.

    A filling is dominated when a larger piece could stand where it has a smaller one with the same
    total, so of equal totals only the one with the larger pieces is kept.
    """
    found: dict[int, tuple[int, ...]] = {}
    stack: list[tuple[int, int, tuple[int, ...]]] = [(len(lengths), room, ())]
    steps = 0
    while stack and steps < limit * 64:
        steps += 1
        below, left, taken = stack.pop()
        at = bisect_right(lengths, left, 0, below) - 1
        while at >= 0 and counts[lengths[at]] <= taken.count(lengths[at]):
            at -= 1
        if at < 0:
            if left <= most_waste and (left not in found or taken > found[left]):
                found[left] = taken
                if left == 0 or len(found) >= limit:
                    break
            continue
        stack.append((at, left, taken))
        stack.append((at + 1, left - lengths[at], (*taken, lengths[at])))
    return [found[waste] for waste in sorted(found)]


def complete_bins(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """The best packing found for a histogram of lengths; optimal when it meets ``least_sequences``."""
    counts = {length: n for length, n in counts.items() if n}
    best = best_fit(counts, capacity)
    least = least_sequences(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    size = sum(f.repeats for f in best)
    left = Counter(counts)
    path: list[tuple[Filling, int, Iterator]] = []
    waste = 0

    def branches() -> Iterator[tuple[tuple[int, ...], int]]:
        lengths = sorted(length for length, n in left.items() if n)
        first = lengths[-1]
        left[first] -= 1
        options = _completions(lengths, left, capacity - first, (size - 1) * capacity - total - waste)
        left[first] += 1
        return iter([((first, *rest), capacity - first - sum(rest)) for rest in options])

    options = branches() if size > least else iter(())
    while size > least and steps > 0:
        steps -= 1
        choice = next(options, None)
        allowed = (size - 1) * capacity - total - waste
        if choice is None or choice[1] > allowed:
            if not path:
                break
            filling, lost, options = path.pop()
            waste -= lost
            for length, n in filling.lengths:
                left[length] += n * filling.repeats
            continue
        own = Counter(choice[0])
        repeats = min(left[length] // n for length, n in own.items())
        if choice[1]:
            repeats = min(repeats, allowed // choice[1])
        filling = Filling(tuple(sorted(own.items(), reverse=True)), repeats)
        for length, n in filling.lengths:
            left[length] -= n * repeats
        path.append((filling, choice[1] * repeats, options))
        waste += choice[1] * repeats
        if any(left.values()):
            options = branches()
        else:
            best = [filling for filling, _, _ in path]
            size = sum(f.repeats for f in best)
            options = iter(())
    return best


def _slots(fillings: list[Filling], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number within the length.

    From number ``start`` on, ``each`` pieces of the length follow one another in every sequence from
    ``sequence`` on, the first of them at ``offset``.  Sorted by length and start.
    """
    used: Counter = Counter()
    rows, sequence = [], 0
    for filling in fillings:
        offset = 0
        for length, each in filling.lengths:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * filling.repeats
            offset += each * length
        sequence += filling.repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return {name: table[:, i] for i, name in enumerate(("length", "start", "each", "sequence", "offset"))}


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read more than once and must give the same rows each time (a checkpoint or a written
    table).  ``order`` names columns that tell pieces apart; equal rows may take each other's places.
    An empty table gives an empty result.
    """
    key = F.xxhash64(*order)
    rows = pieces.count()
    groups = max(1, -(-rows // GROUP_ROWS))
    grouped = pieces.withColumn("_group", F.pmod(key, F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    slots = _slots(complete_bins(counts, capacity), capacity)
    before = sizes.select(
        "length", "_group",
        (F.sum("_rows").over(Window.partitionBy("length").orderBy("_group")) - F.col("_rows")).alias("_before"),
    )
    numbered = grouped.withColumn(
        "_own", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*[c for c in pieces.columns if c != "length"])) - 1
    ).join(before, ["length", "_group"])
    numbered = numbered.select(*pieces.columns, (F.col("_before") + F.col("_own")).alias("_number"))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    span = rows + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots["length"] * span + slots["start"]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            number = batch.column("_number").to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, length * span + number, side="right") - 1
            bin_, turn = np.divmod(number - slots["start"][at], slots["each"][at])
            columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != "_number"]
            columns += [pa.array(slots["sequence"][at] + bin_), pa.array(slots["offset"][at] + turn * length)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbered.mapInArrow(place, schema)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity`` into pieces.

    A document is its ids followed by the end id 0; a null text counts as empty.  Pieces have exactly
    ``capacity`` tokens except a document's first, which takes what is left over.  Returns per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it), ``length`` and
    ``ids_crc32`` (over the ids as little-endian unsigned 32-bit integers).
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"],
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_file)
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            source: list[int] = []
            found: list[tuple[int, int, int, int]] = []
            for row, whole in enumerate(batch.column("text")):
                ids = encoder.encode(whole.as_py()) + end
                tokens = len(ids) // 4
                stop = (tokens - 1) % capacity + 1
                start = piece = 0
                while start < tokens:
                    source.append(row)
                    found.append((piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            piece, start, length, crc = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                schema.names,
            )

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece."""
    checkpoint_root(docs.sparkSession)
    return pack(cut_documents(docs, tokenizer_file, capacity).checkpoint(), capacity)
