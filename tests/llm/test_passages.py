"""Removal of repeated passages against a comparison of all passages in plain Python."""

import random

import pytest

from logsleuth.llm import passages

DOCS = "doc_id long, text string, doc string, print int"  # the last two clash with names used inside


def expected(rows, size=13):
    first = {}
    split = [(i, (text or "").encode().split()) for i, text in rows]
    order = lambda i: passages.LAST if i is None else i
    for i, words in split:
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            first[window] = min(order(i), first.get(window, order(i)))
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < order(i):
                gone.update(range(at, at + size))
        out.append((i, len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone)))
    return out


def found(spark, rows, parts=4, **options):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], DOCS).repartition(parts)
    cleaned = passages.drop_repeated_passages(docs, **options).collect()
    for r in cleaned:
        assert sum(p["end"] - p["start"] for p in r["passages"]) == r["n_removed"]
    return [tuple(r)[:4] for r in cleaned]


def same(a, b):
    key = lambda r: tuple(map(str, r))
    return sorted(a, key=key) == sorted(b, key=key)


@pytest.mark.parametrize("parts", [1, 9])
def test_equals_comparing_all_passages(spark, parts):
    rng = random.Random(parts)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "x\x1cy", " ", "The"]
    shared = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 40, 200)]
    rows = []
    for i in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            words += rng.choice([passage, passage[cut:], [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]])
        rows.append((i, "".join(w + rng.choice([" ", "\n", "\t ", "\r\n"]) for w in words)))
    rows += [(2000 + i, rows[i][1]) for i in range(20)] + [(3000, "a " * 40), (3001, "a " * 20), (3002, "a " * 12), (3003, None), (3004, " ")]
    result = found(spark, rows, parts)
    assert same(result, expected(rows))
    assert 0 < sum(r[2] for r in result) < sum(r[1] for r in result)


def test_missing_and_repeated_keys_and_long_texts(spark):
    long = " ".join(str(i) for i in range(60_000))
    other = " ".join(str(-i) for i in range(30))
    rows = [(1, long), (2, long + " end"), (2, long), (2, other), (2, other), (None, other + " x"), (None, "own " + long), (3, "y" * 1_000_000), (4, "y" * 1_000_000)]
    assert same(found(spark, rows), expected(rows))
    assert found(spark, []) == []
    assert found(spark, [(None, None)]) == [(None, 0, 0, "")]


def test_shorter_passages(spark):
    rows = [(1, "a b c d e f"), (2, "x b c d e f"), (3, "b c d e")]
    assert same(found(spark, rows, words=5), [(1, 6, 0, "a b c d e f"), (2, 6, 5, "x"), (3, 4, 0, "b c d e")])


def test_beginnings_part_suffixes_evenly():
    pieces = [f"x the {i % 7} word {i} end" for i in range(100)]
    found = passages.group_beginnings(pieces, 8)
    assert found == sorted(found) and 4 <= len(found) <= 7
    assert {len(b.split()) for b in found} > {1}
    assert passages.group_beginnings([], 8) == []


def test_passages_that_span_batches(spark):
    shared = " ".join(f"w{i}" for i in range(16))
    rows = [(i, f"own{i} {shared} {'x ' * (i % 3)}end{i}") for i in range(40)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        assert same(found(spark, rows), expected(rows))
    finally:
        spark.conf.set(size, before)


def test_labels_are_short_and_keep_order_and_equality():
    suffixes = [b"a", b"a b", b"a b c", b"b " + b"y" * 1_000_000, b"b " + b"y" * 1_000_001, b"the same beginning of one", b"the same beginning of two"]
    labels = [passages.label_of(s) for s in suffixes]
    assert {len(label) for label in labels} == {32}
    assert len(set(labels)) == len(suffixes) and labels[0] == passages.label_of(b"a")
    assert labels[:3] == sorted(labels[:3]) and max(labels[:3]) < min(labels[3:5]) < min(labels[5:])
