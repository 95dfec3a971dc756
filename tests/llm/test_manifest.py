"""The Merkle manifest against a tree that is built level by level in plain Python."""

import hashlib
import random

import pytest

from logsleuth.llm import manifest

DOCS = "doc_id long, source string, text string, received string, tree string, position int"  # the last two clash with names used inside


def digest(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def tree_and_proofs(leaves):
    """Root of a list of leaves, and for each leaf its siblings with its place among them."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 :][:16]
            path.append((i % 16, run[: i % 16] + run[i % 16 + 1 :]))
        nodes, at = [digest(nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def leaf(values):
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))) for s in names}
    trees = {s: tree_and_proofs([leaf(r[:3]) for r in ordered[s]]) for s in names}
    root, above = tree_and_proofs([trees[s][0] for s in names])
    out = []
    for s, up in zip(names, above):
        for row, path in zip(ordered[s], trees[s][1]):
            node = leaf((*row[:2], row[3]))
            for place, others in path + up:
                node = digest(others[:place] + [node] + others[place:])
            proof = digest([d for _, others in path + up for d in others])
            out.append((row[0], leaf(row[:3]), trees[s][0], root, proof, node, node == root))
    return out


def checked(spark, rows):
    docs = spark.createDataFrame([(*row, "t", 1) for row in rows], DOCS)
    return [tuple(r) for r in manifest.checked_copies(docs, ("doc_id", "source", "text"), {"text": "received"}).collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {"": 5, None: 3, "é": 300, "z": 1}, {"big": 4097, "small": 2}, {str(i): 1 + i % 3 for i in range(40)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(7)
    rows, ids = [], iter(rng.sample(range(10**6), sum(sizes.values())))
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Text", "très long " * rng.randint(1, 9)])
            rows.append((next(ids), source, text, text.lower() if text and rng.random() < 0.3 else text))
    rng.shuffle(rows)
    key = lambda r: (r[0], r[1])
    assert sorted(checked(spark, rows), key=key) == sorted(expected(rows), key=key)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, "a", "x", "x")] * 20 + [(None, "a", "x", "x"), (None, "a", None, None), (2, None, "long " * 100_000, "changed")]
    found = checked(spark, rows)
    key = lambda r: tuple(map(str, r))
    assert sorted(found, key=key) == sorted(expected(rows), key=key)
    assert [r[0] for r in found if not r[-1]] == [2]
    assert checked(spark, []) == []
