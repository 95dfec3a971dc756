"""Near-duplicate texts by MinHash signatures and an exact check of their shingles.

A text's set of five-word shingles is sketched by the smallest values of several hash functions,
a few bits of each.  The sketch is split into parts, and sketches of texts that are similar enough agree
in one part but for a single place, except with a probability under one in a thousand at the threshold
itself; a lower threshold takes more parts.  Each way to leave one place of a part out gives a key, and
texts that share a key are compared.

Comparing keeps groups and not pairs: texts are joined to a group by one link each, so a thousand
copies give a thousand rows.  The groups of close sketches are then taken apart again by comparing the
full shingle sets of their members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.llm.components import connected_components
from logsleuth.session import checkpoint_root, new_run_dir

WORDS = 5
#: Places of a sketch, and the largest share of pairs at the threshold that its comparison may miss.
PLACES, MISSED = 32, 0.001
#: Sketches compared by one task at a time, and shingles that a task holds for the exact check.
BLOCK_ROWS, BLOCK_SHINGLES = 65_536, 4_000_000

_random = np.random.default_rng(20240301)
_WEIGHTS = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A factor per number of words, so that a short text never equals a shingle of a longer one.
_OF_SIZE = _random.integers(0, 2**63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared without regard to the case of A to Z.  A text
    with fewer than five words is one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    whole = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        whole += hashes[i : i + len(whole)] * _WEIGHTS[i]
    whole ^= whole >> _SHIFT
    whole *= _OF_SIZE[size]
    whole ^= whole >> _SHIFT
    whole.sort()
    return whole[np.concatenate([[True], whole[1:] != whole[:-1]])]


def sketch(own: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function over a set of shingles."""
    least = [(own * factor).min() for factor in _FACTORS]
    mixed = np.array(least, np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(48)).astype(np.uint16)


def parts_for(similar: int) -> int:
    """Parts that a sketch needs for texts that share ``similar`` percent of their shingles.

    Sketches that differ in fewer than two places a part always have a part with one difference at most.
    """
    share = similar / 100
    chances = [math.comb(PLACES, n) * (1 - share) ** n * share ** (PLACES - n) for n in range(PLACES + 1)]
    return next(parts for parts in range(1, PLACES) if sum(chances[2 * parts :]) < MISSED)


def part_keys(sketches: np.ndarray, parts: int) -> np.ndarray:
    """A row of keys per sketch: each part of it with each of its places left out."""
    keys = []
    for number, part in enumerate(np.array_split(np.arange(PLACES), parts)):
        for left_out in part:
            key = np.full(len(sketches), number * PLACES + left_out + 1, np.uint64)
            for place in part[part != left_out]:
                key = (key ^ sketches[:, place].astype(np.uint64)) * _MIX
                key ^= key >> _SHIFT
            keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def _sketched(docs: DataFrame, parts: int) -> DataFrame:
    """Per text: ``id``, number of shingles, digest of the whole set, low bytes of the sketch, and keys."""
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("sketch", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], np.zeros((batch.num_rows, PLACES), np.uint16)
            for row, text in enumerate(batch.column("text")):
                own = shingles(text.as_py())
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                if len(own):
                    sketches[row] = sketch(own)
            keys = part_keys(sketches, parts)
            offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            low = sketches.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([s.tobytes() for s in low], pa.binary()), pa.ListArray.from_arrays(offsets, keys.ravel())],
                schema.names,
            )

    return docs.mapInArrow(run, schema)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a new folder below the shared checkpoint folder."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spanning_links(ids: np.ndarray, near, start: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all rows which a chain of near rows connects, one less than rows in each group.

    ``near(row, others)`` tells which of ``others`` are near ``row``.  Rows already reached are never
    compared again, so a group of copies takes one comparison per member.
    """
    left = np.arange(len(ids))
    links = []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            found = near(row, left)
            if found.any():
                links += [(int(ids[row]), int(i)) for i in ids[left[found]]]
                reached.extend(left[found])
                left = left[~found]
    return links


def _close_sketches(members: DataFrame, parts: int) -> DataFrame:
    """Links between texts that share a key and have close sketches, with fewer than two differences a part.

    Keys with very many texts are cut into blocks, and every two blocks meet in a task of their own.
    """
    keyed = members.select("id", "sketch", F.explode("keys").alias("key"))
    many = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS).select("key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    many = stored(many, "frequent-keys")  # few or no rows, and Spark then knows their size
    keyed = keyed.join(many, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    paired = keyed.select("id", "sketch", "key", F.explode(meets).alias("pair"))
    dealt = paired.repartition("key", "pair").sortWithinPartitions("key", "pair", "id")

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Whole groups of rows: ids, sketches and where each group starts; a group cut by a batch waits for the next."""
        kept: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, PLACES)
            rows = (column("id"), sketches, column("key"), column("pair"))
            changes = np.flatnonzero((rows[2][1:] != rows[2][:-1]) | (rows[3][1:] != rows[3][:-1])) + 1
            if kept and (kept[-1][2][-1], kept[-1][3][-1]) != (rows[2][0], rows[3][0]):
                yield _joined(kept)
                kept = []
            if len(changes):
                kept.append(tuple(r[: changes[-1]] for r in rows))
                yield _joined(kept)
                kept = [tuple(r[changes[-1] :] for r in rows)]
            else:
                kept.append(rows)
        if kept:
            yield _joined(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sketches, starts in groups(batches):
            sizes = np.diff(np.append(starts, len(ids)))
            first = np.repeat(starts, sizes)
            several = np.repeat(sizes, sizes) > 1
            close = several.copy()
            close[several] = (sketches[several] != sketches[first[several]]).sum(axis=1) < 2 * parts
            # Most groups hold texts that are all close to the first; only the others need more comparisons.
            linked = close & (np.arange(len(ids)) != first)
            links = [np.stack([ids[first[linked]], ids[linked]], axis=1)]
            for start in np.unique(first[several & ~close]):
                rows = slice(start, start + sizes[np.searchsorted(starts, start)])
                own = sketches[rows]
                near = lambda row, others: (own[others] != own[row]).sum(axis=1) < 2 * parts
                links.append(np.array(spanning_links(ids[rows], near), np.int64).reshape(-1, 2))
            a, b = np.unique(np.concatenate(links), axis=0).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sketches, keys, pairs = (np.concatenate(p) for p in zip(*parts))
    changes = np.flatnonzero((keys[1:] != keys[:-1]) | (pairs[1:] != pairs[:-1])) + 1
    return ids, sketches, np.concatenate([[0], changes])


def _similar_texts(docs: DataFrame, groups: DataFrame, similar: int) -> DataFrame:
    """Links between texts of one group whose full shingle sets are similar enough.

    ``groups`` has ``id``, ``component`` and ``n_shingles``.  Small groups share a task; large ones are cut
    into blocks, and every two blocks meet in a task of their own.
    """
    sizes = groups.groupBy("component").agg(F.sum("n_shingles").alias("size")).checkpoint()
    tasks = max(1, int((sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES * 2))
    tasks = max(tasks, docs.sparkSession.sparkContext.defaultParallelism)
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    dealt = groups.join(sizes.withColumn("blocks", blocks), "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    dealt = dealt.select("id", "component", F.explode(meets).alias("pair"), "blocks")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "pair"))
    texts = docs.join(dealt.select("id", "component", task.alias("task")), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, group in rows.sort_values("id").groupby("component", sort=False):
            if len(group) > 1:
                links += similar_links(group["id"].to_numpy(), [shingles(text) for text in group["text"]], similar)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return texts.groupBy("task").applyInPandas(compare, "a long, b long")


class SharedShingles:
    """Counts how many shingles texts have in common, for many pairs at a time.

    Shingles that a large share of the texts have are columns of a matrix, whose product with itself counts them;
    the others are looked up in lists of the texts that have them.
    """

    #: A shingle is a column from this share of the texts on.
    COLUMN_FROM = 1 / 8

    def __init__(self, sets: list[np.ndarray]):
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
        _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        frequent = holders > max(1, len(sets) * self.COLUMN_FROM)
        in_column = frequent[token]
        self.matrix = np.zeros((len(sets), np.count_nonzero(frequent)), np.float32)
        self.matrix[owners[in_column], (np.cumsum(frequent) - 1)[token[in_column]]] = 1
        # Tokens of each text that some, but not many others have, and the texts of each such token.
        listed = ((holders > 1) & ~frequent)[token]
        self.tokens = np.split(token[listed], np.cumsum(np.bincount(owners[listed], minlength=len(sets)))[:-1])
        self.owners = owners[listed][np.argsort(token[listed], kind="stable")]
        self.ends = np.cumsum(np.where((holders > 1) & ~frequent, holders, 0))
        self.starts = np.concatenate([[0], self.ends[:-1]])

    def __call__(self, start: int, stop: int) -> np.ndarray:
        """For each text from ``start`` to ``stop`` what it shares with every text from ``start`` on."""
        counts = self.matrix[start:stop] @ self.matrix[start:].T
        for line, tokens in zip(counts, self.tokens[start:stop]):
            if len(tokens):
                listed = np.concatenate([self.owners[self.starts[t] : self.ends[t]] for t in tokens])
                line += np.bincount(listed, minlength=len(self.matrix))[start:]
        return counts


def similar_links(ids: np.ndarray, sets: list[np.ndarray], similar: int, block: int = 128) -> list[tuple[int, int]]:
    """Links that connect all texts which a chain of similar ones connects, fewer than texts.

    Texts are compared with all later ones, a block of them at a time, until those that are left belong together.
    """
    sizes = np.array([len(s) for s in sets])
    shared = SharedShingles(sets)
    part = similar / (100 + similar) * sizes  # what similar texts share at least is the sum of theirs
    groups = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    for start in range(0, len(sets), block):
        if (groups[start:] == groups[start]).all():
            break
        counts = shared(start, start + block)
        for row, line in enumerate(counts, start):
            others = np.flatnonzero(line >= part[start:] + (part[row] - 0.01))
            common, others = line[others].astype(np.int64), start + others
            near = others[(100 * common >= similar * (sizes[row] + sizes[others] - common)) & (groups[others] != groups[row])]
            if len(near):
                found, first = np.unique(groups[near], return_index=True)
                links += [(int(ids[row]), int(i)) for i in ids[near[first]]]
                groups[np.isin(groups, found)] = groups[row]
    return links


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similar: int = 85) -> DataFrame:
    """Group texts that chains of near copies connect.

    Near copies have at least ``similar`` percent of all their shingles in common.

    Returns one row per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest key in its
    group, its own where it stands alone) and ``kept`` (whether it is that key).  Null texts count as empty; texts
    without words are linked with nothing, not even each other.  A null key stands alone with a null
    ``component_id`` and is kept.  Keys are integers; rows repeated under one key are kept together.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    checkpoint_root(docs.sparkSession)
    parts = parts_for(similar)
    sketched = _sketched(rows, parts).checkpoint()
    filled = sketched.where("id is not null and n_shingles > 0")
    # Equal sets need no comparison: the smallest key of each goes on for all.
    same = filled.groupBy("digest").agg(F.min("id").alias("first"))
    copies = filled.join(same, "digest").select("id", "first").where("id != first")
    members = filled.join(same.withColumnRenamed("first", "id"), ["digest", "id"], "left_semi").dropDuplicates(["id"])
    groups = connected_components(_close_sketches(members, parts))
    candidates = groups.select(F.col("node").alias("id"), "component").union(groups.select(F.col("component").alias("id"), "component").distinct())
    candidates = candidates.join(sketched.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    links = _similar_texts(rows, candidates, similar)
    found = connected_components(links.union(copies.toDF("a", "b")))
    return (
        sketched.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component").isNull() | (F.col("component") == F.col("id")), F.lit(True)).alias("kept"),
        )
    )
