"""Removal of passages that an earlier document has word for word.

All places of all texts from which the same words follow for long enough form a deep node of the corpus's
suffix tree.  The tree is built in parts: beginnings of different lengths, chosen so that about as many
suffixes start with each, deal the suffixes to groups, and each group's subtree is read off its sorted suffixes.
Between tasks a suffix travels as a label of fixed size, since only the order and the equality of suffixes matter.

Most suffixes have no equal and need no tree.  Of the short word sequences in a passage the one with the least
hash is its mark; equal passages have equal marks, so only places whose mark another document has as well are
looked at further.  Marks are a fifth as many as words.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsleuth.llm.near_copies import stored

#: Words that make a passage, and words of the sequences that can mark it.
WORDS, MARK = 13, 5
#: Bytes of text whose suffixes share a group, about, and pieces of texts from which the groups' beginnings are chosen.
GROUP_BYTES, SAMPLE = 16_000_000, 4_096
#: Marks that a task compares at a time, bytes of passages that it remembers, and suffixes that it sends on together.
CHUNK, REMEMBERED, SENT = 2_000_000, 90_000_000, 20_000
#: Bytes of a suffix's label that are its own beginning, and bytes that are a digest of all of it.
BEGINNING, DIGEST = 16, 16
#: Stands for a missing key, which comes after all others.
LAST = 2**63 - 1

_MIX = np.uint64(0x9E3779B97F4A7C15)


def marks_of(words: list[bytes], length: int) -> np.ndarray:
    """The mark of each passage of ``length`` words, by its first word."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    short = hashes[: len(words) - MARK + 1].copy()
    for i in range(1, MARK):
        short = (short ^ (short >> np.uint64(32))) * _MIX + hashes[i : i + len(short)]
    short ^= short >> np.uint64(29)
    least = short[: len(words) - length + 1].copy()
    for i in range(1, length - MARK + 1):
        np.minimum(least, short[i : i + len(least)], out=least)
    return least.view(np.int64)


def _shared_marks(texts: DataFrame, length: int) -> DataFrame:
    """Per document (``doc``) the ``marks`` that at least one other document has."""

    def emit(marks: list[np.ndarray], docs: list[int]) -> pa.RecordBatch:
        every, owners = np.concatenate(marks), np.repeat(np.array(docs, np.int64), [len(m) for m in marks])
        order = np.argsort(every, kind="stable")
        every, owners = every[order], owners[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        rank = np.arange(len(every)) - np.repeat(starts, np.diff(np.append(starts, len(every))))
        # Two documents tell all others of the mark; the rest of this chunk need not meet them.
        return pa.RecordBatch.from_arrays([pa.array(every), pa.array(owners), pa.array(rank > 1)], ["mark", "doc", "known"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, docs, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                own = marks_of(text.as_py().encode().split(), length)
                if len(own):
                    marks.append(np.unique(own[np.concatenate([[True], own[1:] != own[:-1]])]))
                    docs.append(doc)
                    size += len(marks[-1])
                if size > CHUNK:
                    yield emit(marks, docs)
                    marks, docs, size = [], [], 0
        if marks:
            yield emit(marks, docs)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows beside a row with the same mark, and known ones."""
        last = np.zeros((3, 0), np.int64)  # two rows of the batch before, the second of which waits for its neighbour
        for batch in batches:
            rows = np.hstack([last, np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("mark", "doc", "known")])])
            yield keep(rows, last.shape[1] - 1, rows.shape[1] - 1)
            last = rows[:, -2:]
        yield keep(last, last.shape[1] - 1, last.shape[1])

    def keep(rows: np.ndarray, start: int, stop: int) -> pa.RecordBatch:
        marks, docs, known = rows
        held = known == 1
        held[1:] |= marks[1:] == marks[:-1]
        held[:-1] |= marks[1:] == marks[:-1]
        at = np.flatnonzero(held)
        at = at[(at >= start) & (at < stop)]
        return pa.RecordBatch.from_arrays([pa.array(docs[at]), pa.array(marks[at])], ["doc", "mark"])

    marks = texts.select("doc", "text").mapInArrow(run, "mark long, doc long, known boolean")
    dealt = marks.repartition(F.when(F.col("known"), F.xxhash64("doc")).otherwise(F.col("mark"))).sortWithinPartitions("known", "mark")
    return dealt.mapInArrow(shared, "doc long, mark long").groupBy("doc").agg(F.collect_set("mark").alias("marks"))


def group_beginnings(pieces: list[str], groups: int) -> list[bytes]:
    """Beginnings of suffixes that part them into ``groups`` of about the same size, each as short as can be."""
    suffixes = set()
    for piece in pieces:
        words = piece.encode().split()[1:-1]  # the outer words may be cut
        suffixes.update(b" ".join(words[i : i + WORDS]) for i in range(len(words)))
    ordered = sorted(suffixes)
    found = []
    for i in range(1, groups):
        at = i * len(ordered) // groups
        if at:
            before, words = ordered[at - 1], ordered[at].split(b" ")
            found.append(next(b for b in (b" ".join(words[:n]) for n in range(1, len(words) + 1)) if b > before))
    return sorted(set(found))


def label_of(suffix: bytes) -> bytes:
    """Stands for a suffix cut to a passage's length: equal for equal ones only, and in the order of their first bytes."""
    return suffix[:BEGINNING].ljust(BEGINNING, b"\0") + blake2b(suffix, digest_size=DIGEST).digest()


def _repeated(texts: DataFrame, length: int, beginnings: list[bytes], tasks: int) -> DataFrame:
    """Per text (``doc``, ``print``) the places ``at`` which start a passage that an earlier document has."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes to compare, cut to a passage's length.  Of those with equal words a task sends the first document's on."""
        seen: dict[bytes, int] = {}
        size = 0
        for batch in batches:
            rows: list[tuple] = []
            for doc, own_print, text, marks in zip(*(batch.column(c) for c in ("doc", "print", "text", "marks"))):
                doc, own_print, words = doc.as_py(), own_print.as_py(), text.as_py().encode().split()
                places: dict[bytes, list[int]] = {}
                for i in np.flatnonzero(np.isin(marks_of(words, length), marks.values.to_numpy())).tolist():
                    places.setdefault(b" ".join(words[i : i + length]), []).append(i)
                found = []
                for suffix, at in places.items():
                    label = label_of(suffix)
                    if seen.get(label, doc) < doc:
                        found += at
                    else:
                        size += len(suffix)
                        seen[label] = doc
                        rows.append((bisect_right(beginnings, suffix), label, doc, own_print, at))
                if found:
                    rows.append((doc % (len(beginnings) + 1), None, doc, own_print, found))
                if size > REMEMBERED:
                    seen, size = {}, 0
                if len(rows) > SENT:
                    yield _table(rows, SUFFIXES)
                    rows = []
            yield _table(rows, SUFFIXES)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read a subtree off its sorted suffixes: equal neighbours share a deep node, the first document coming first."""
        node, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            known = batch.column("label").is_null().to_numpy(zero_copy_only=False)
            labels, docs = batch.column("label").fill_null(b""), batch.column("doc").to_numpy()
            new = np.concatenate([[labels[0].as_py() != node], pc.not_equal(labels[1:], labels[:-1]).to_numpy(zero_copy_only=False)])
            firsts = np.concatenate([[first], docs[new]])[np.cumsum(new)]
            yield batch.select(PLACES.names).filter(pa.array(known | (docs > firsts)))
            node, first = labels[-1].as_py(), firsts[-1]

    sent = texts.mapInArrow(suffixes, "group int, label binary, doc long, print int, at array<int>")
    dealt = sent.repartition(tasks, "group").sortWithinPartitions("label", "doc")
    found = dealt.mapInArrow(nodes, "doc long, print int, at array<int>")
    return found.groupBy("doc", "print").agg(F.flatten(F.collect_list("at")).alias("at"))


PLACES = pa.schema([("doc", pa.int64()), ("print", pa.int32()), ("at", pa.list_(pa.int32()))])
SUFFIXES = pa.schema([("group", pa.int32()), ("label", pa.binary()), *PLACES])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Remove every word that belongs to ``words`` consecutive words which also stand in a document with a smaller key.

    Words are separated by ASCII white space and compared as they are; passages are looked for in the texts as
    given, not in what is left of them.  Returns one row per input row: ``key``, ``n_words``, ``n_removed``, ``text``
    (the words that stay, joined by one space) and ``passages`` (the removed stretches as ``start`` and ``end``, in
    words).  Null texts are empty.  A missing key counts as the largest; rows with the same key never remove
    each other's words.  An empty table gives an empty result.
    """
    if words < MARK:
        raise ValueError(f"a passage needs {MARK} words or more")
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("doc"), content.alias("text")).withColumn("print", F.hash("text"))

    # Whole texts that an earlier document has need no comparison of their parts.
    digests = rows.select("doc", "print", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    first = stored(first, "repeated-texts")  # small or not, Spark then knows its size
    copies = stored(digests.join(first, "digest").where("doc > first").select("doc", "print").distinct(), "copied-texts")
    single = rows.join(copies, ["doc", "print"], "left_anti")

    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chance = F.xxhash64("doc", "print")
    some = rows.where(F.pmod(chance, F.lit(max(1, count // SAMPLE))) == 0).limit(2 * SAMPLE)
    piece = F.substring("text", 1 + F.pmod(F.shiftright(chance, 20), F.greatest(F.length("text"), F.lit(1))).cast("int"), F.lit(400))
    pieces = [r["piece"] for r in some.select(piece.alias("piece")).collect()]
    tasks = max(2 * spark.sparkContext.defaultParallelism, size // GROUP_BYTES)
    marks = stored(_shared_marks(single, words), "shared-marks")
    repeated = _repeated(single.join(marks, "doc"), words, group_beginnings(pieces, 4 * tasks), tasks)
    whole = copies.select("doc", "print", F.lit(None).cast("array<int>").alias("at"), F.lit(True).alias("copied"))
    repeated = stored(repeated.withColumn("copied", F.lit(False)).union(whole), "repeated-passages")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own_key, content, at, copied in zip(*(batch.column(c) for c in ("key", "text", "at", "copied"))):
                own = content.as_py().encode().split()
                change = np.zeros(len(own) + 1, np.int32)
                if copied.as_py() and len(own) >= words:
                    change[[0, -1]] = 1, -1
                elif at.is_valid:
                    starts = at.values.to_numpy()
                    change[starts] += 1
                    np.subtract.at(change, starts + words, 1)
                covered = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
                left = [w for w, gone in zip(own, covered.tolist()) if not gone] if edges else own
                out.append((own_key.as_py(), len(own), int(covered.sum()), b" ".join(left).decode(), [{"start": a, "end": b} for a, b in edges]))
            yield _table(out, CLEANED)

    marked = rows.join(repeated, ["doc", "print"], "left").select("key", "text", "at", "copied")
    cleaned = marked.mapInArrow(clean, "key long, n_words long, n_removed long, text string, passages array<struct<start: int, end: int>>")
    return cleaned.withColumnRenamed("key", key)


CLEANED = pa.schema([
    ("key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()),
    ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
