"""Phrases whose words occur together more often than apart.

Frequent phrases are mined shard by shard.  A shard holds some of the texts of a language, and a phrase
that reaches the least count over all of them reaches its share of it in one shard at least.  So each shard
lists the phrases that are frequent by this lower measure, and only those that some shard lists are then
counted in all texts.  The more shards there are, the rarer a listed phrase may be, so all are counted by hash at
first, in a few bytes each, and only those that can be frequent by that are counted word for word.  Phrases are
remembered as bits of a table of fixed size; one that meets foreign bits is counted as well and falls out by its count.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.llm.near_copies import stored

#: Words of a phrase at most, and occurrences that it needs.
LONGEST, SUPPORT = 4, 30
#: Bytes of text that a task mines at a time.
SHARD_BYTES = 64_000_000
#: A shard's phrases are sorted in so many turns, which keeps memory low; a power of two up to 256.
TURNS = 8
#: A table of phrases has 2**27 bits, which are 16 MB, in pages of 4096 bytes.  A phrase sets two bits.
BITS, PAGE = 27, 4096
#: A longer phrase that holds this percentage of a phrase's occurrences replaces it.
COVERED = 80
#: Parts of a language that are ranked apart at first.
PARTS = 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A to Z, makes tabs spaces, and marks the ends of pieces by a byte that UTF-8 never uses.
_BYTES = bytes(0xFF if b in _ENDS else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words(dict):
    """Numbers for words in the order of their first use; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def add(self, text: bytes, numbers: array) -> None:
        """Append the words of a text, by number."""
        numbers.extend(map(self.__getitem__, text.translate(_BYTES).replace(b"\xff", b" \xff ").split()))
        numbers.append(0)


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the table, both taken from the upper half of a hash."""
    upper = hashes >> np.uint64(32)
    return upper >> np.uint64(32 - BITS), upper * _MIX >> np.uint64(64 - BITS)


#: Chooses phrases by their hashes and counts.
Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


def chosen_phrases(words: list[bytes], numbers: np.ndarray, choose: Choice, lang: str = "") -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of a shard that ``choose`` takes: words, hashes, counts, and where each first occurs.

    A phrase is looked at only where both phrases that are one word shorter were chosen.  Equal phrases of
    different languages have different hashes.
    """
    seed = xxhash.xxh3_64_intdigest(lang)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))
    at = np.arange(len(numbers), dtype=np.int32)[numbers > 0]
    codes = np.where(numbers > 0, numbers, np.int32(-1))  # of the chosen phrase that starts at a place, or -1
    for length in range(1, LONGEST + 1):
        turns = codes.astype(np.uint8) % np.uint8(TURNS)
        total = 0
        for turn in range(TURNS):
            own = at[turns[at] == turn]
            if not len(own):
                continue
            # The phrase that is one word shorter and the last word.
            keys = codes[own].astype(np.int64) << 32 | numbers[own + length - 1]
            order = np.argsort(keys, kind="stable")
            keys, own = keys[order], own[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts, first = np.diff(np.append(starts, len(keys))), own[starts]
            hashed = np.zeros(len(first), np.uint64)
            for i in range(length):
                hashed = (hashed ^ hashes[numbers[first + i]]) * _MIX
                hashed ^= hashed >> np.uint64(32)
            taken = choose(hashed, counts)
            # Each place is read in its own turn only, so its code can be replaced at once.
            codes[own] = np.repeat(np.where(taken, total + np.cumsum(taken) - 1, -1).astype(np.int32), counts)
            total += np.count_nonzero(taken)
            del keys, own, order
            yield length, hashed[taken], counts[taken], first[taken]
        at = at[codes[at] >= 0]
        goes_on = codes[at + 1] >= 0  # the last place is the end of a piece
        codes[at[~goes_on]] = -1
        at = at[goes_on]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[bytes], np.ndarray]]:
    """Texts of one language after another: language, their bytes, its bytes over all texts, words and their numbers."""
    held: dict[str, list] = {}
    size = 0

    def add(lang: str, total: int, text: bytes) -> None:
        shard = held.setdefault(lang, [0, total, Words(), array("i")])
        shard[0] += len(text)
        shard[2].add(text, shard[3])

    def mined():
        while held:
            lang, (own, total, words, numbers) = held.popitem()
            words = list(words)  # the numbers are not needed any more, and take most memory
            yield lang, own, total, words, np.frombuffer(numbers, np.int32)

    for batch in batches:
        for lang, total, text in zip(*(batch.column(c) for c in ("lang", "total", "text"))):
            text = text.as_py().encode()
            add(lang.as_py(), total.as_py(), text)
            size += len(text)
            if size >= SHARD_BYTES:
                yield from mined()
                size = 0
    yield from mined()


def _pages(hashes: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pages of a table that the phrases with these hashes set bits of."""
    table = np.zeros(2**BITS // 8, np.uint8)
    for some in hashes:
        for bits in _bits(some):
            for bit in range(8):
                table[bits[bits & np.uint64(7) == bit] >> np.uint64(3)] |= np.uint8(1 << bit)
    pages = table.reshape(-1, PAGE)
    used = np.flatnonzero(pages.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([pages[i].tobytes() for i in used], pa.binary())], ["page", "bits"])


def _table(pages: DataFrame) -> Choice:
    """Chooses the phrases whose bits are set in any of the given pages; the table is sent to every executor."""
    table = np.zeros((2**BITS // 8 // PAGE, PAGE), np.uint8)
    for row in pages.groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits")).toLocalIterator():
        table[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    sent = pages.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def choose(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        one, other = (sent.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 for bits in _bits(hashes))
        return one & other == 1

    return choose


def _listed(rows: DataFrame, support: int) -> Choice:
    """Chooses all phrases that reach their share of ``support`` in some shard."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for lang, own, total, words, numbers in _shards(batches):
            least = -(-support * own // max(1, total))
            for _, some, _, _ in chosen_phrases(words, numbers, lambda _, counts: counts >= least, lang):
                yield some

    return _table(rows.mapInArrow(lambda batches: _pages(hashes(batches)), "page int, bits binary"))


def _frequent(rows: DataFrame, listed: Choice, support: int, groups: int) -> Choice:
    """Chooses the listed phrases whose hashes occur ``support`` times in all shards together.

    The lower half of a hash deals it to one of ``groups`` (a power of two), where the upper half is counted.
    """
    small = np.min_scalar_type(support)  # a shard's count matters up to the support only

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, _, words, numbers in _shards(batches):
            for _, hashes, counts, _ in chosen_phrases(words, numbers, listed, lang):
                group = (hashes & np.uint64(groups - 1)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                own, starts = np.unique(group[order], return_index=True)
                upper = np.split((hashes[order] >> np.uint64(32)).astype(np.uint32), starts[1:])
                counts = np.split(np.minimum(counts[order], support).astype(small), starts[1:])
                packed = [pa.array([part.tobytes() for part in parts[: len(own)]], pa.binary()) for parts in (upper, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(own), *packed], ["group", "hashes", "counts"])

    def reaching(group: pa.Table) -> pa.Table:
        upper, counts = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("hashes", np.uint32), ("counts", small)))
        order = np.argsort(upper)
        found, starts = np.unique(upper[order], return_index=True)
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64) if len(found) else found
        frequent = found[sums >= support].astype(np.uint64) << np.uint64(32)
        return pa.table({"bit": pa.array(np.concatenate(_bits(frequent)).astype(np.int64))})

    counted = rows.mapInArrow(count, "group int, hashes binary, counts binary")
    bits = counted.groupBy("group").applyInArrow(reaching, "bit long").withColumn("page", F.expr(f"int(bit div {8 * PAGE})"))
    return _table(bits.groupBy("page").agg(F.bitmap_construct_agg(F.col("bit") % (8 * PAGE)).alias("bits")))


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT) -> DataFrame:
    """Exact counts of all phrases with ``support`` occurrences in their language, single words included.

    Returns ``lang``, ``phrase`` and ``a``; the empty phrase has the number of all words.  Letters A to Z are
    lower-cased, and no phrase crosses a punctuation mark or a line end.  Null texts are empty; a null language is ``und``.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sizes = stored(rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total")), "language-sizes")
    total = sizes.agg(F.sum("total")).first()[0] or 0
    shards = max(-(-total // SHARD_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    rows = rows.join(sizes, "lang").coalesce(shards)
    # Four groups for each shard, so that one holds about a quarter of a shard's phrases.
    frequent = _frequent(rows, _listed(rows, support), support, 1 << int(4 * shards - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, _, words, numbers in _shards(batches):
            yield _batch(lang, [""], [np.count_nonzero(numbers)])
            for length, _, counts, first in chosen_phrases(words, numbers, frequent, lang):
                for some in range(0, len(first), 100_000):
                    places = first[some : some + 100_000]
                    parts = [map(words.__getitem__, numbers[places + i].tolist()) for i in range(length)]
                    yield _batch(lang, [b" ".join(p).decode() for p in zip(*parts)], counts[some : some + 100_000])

    counted = rows.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return counted.where((F.col("a") >= support) | (F.col("phrase") == ""))


def _batch(lang: str, phrases: list[str], counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases)), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "a"])


def _words(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = SUPPORT, best: int = 2_000) -> DataFrame:
    """The ``best`` phrases of two to four words in each language.

    A phrase is cut into two parts where they stick together least.  With ``a`` occurrences of the phrase and ``l``
    and ``r`` of its parts, its score is ``2000000 * a / (l + r)``, rounded down: a million where no part ever
    occurs without the other.  Of cuts with equal scores the first counts.  Phrases that mostly occur inside a
    longer one are left out.  Ties go to the more frequent phrase, then to the first by UTF-8 bytes.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Repeated rows count each time; an empty table has no phrases.  Texts are read as in :func:`phrase_counts`.
    """
    counts = stored(phrase_counts(docs, text, lang, support), "phrase-counts")
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words")).where("length > 1")

    cuts = phrases.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    covered = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))

    # The best of each part of a language come first, so that no task ranks all its phrases.
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    rank = lambda *parts: F.row_number().over(Window.partitionBy("lang", *parts).orderBy(*order))
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", rank("part")).where(F.col("rank") <= best)
    ranked = parted.withColumn("rank", rank()).where(F.col("rank") <= best)
    total = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
