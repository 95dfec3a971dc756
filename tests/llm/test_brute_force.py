"""Operators on random small tables equal plain Python versions of their rules."""

import collections
import random
import re

import numpy as np

from logsleuth.llm import exact_copies, secrets, site_lines, token_files


def test_exact_copies_equal_grouping_by_text(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, "", " ", "a", "A", "b" * 10_000, f"own {i}"])) for i in range(600)]
    texts = collections.defaultdict(list)
    for i, text in rows:
        texts[text or ""].append(i)
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        i: (max(same), len(same), i == max(same)) for same in texts.values() for i in same
    }


def test_site_lines_equal_counting_pages(spark):
    rng = random.Random(12)
    pool = ["menu", " menu", "\tfoot", "foot", "", " ", "news", "é", *(f"line {i}" for i in range(12))]
    rows = [(i, rng.choice([None, "a.example", "b.example", "c.example"]), "\n".join(rng.choices(pool, k=rng.randint(0, 6)))) for i in range(60)]
    pages, seen = collections.Counter(), collections.Counter()
    split = lambda text: [line.strip() for line in text.split("\n") if line.strip()]
    for _, host, text in rows:
        pages[host] += 1
        seen.update((host, line) for line in set(split(text)))
    stays = lambda host, line: seen[host, line] < site_lines.LEAST_PAGES or seen[host, line] <= site_lines.RATIO * pages[host]
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "\n".join(line for line in split(text) if stays(host, line)) for i, host, text in rows}


def plain_secrets(text):
    """Spans of known forms, found by trying every start in turn."""
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = []
    for order, (kind, pattern, least) in enumerate([("assign", assign, 6), ("access", re.compile("AKIA([A-Z0-9]+)"), 16), ("hex", re.compile("([0-9a-f]+)"), 24)]):
        at = 0
        while at < len(text):
            match = pattern.match(text, at)
            if match and len(match[1]) >= least:
                spans.append((at, order, kind, match.end()))
            at = match.end() if match else at + 1
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_secrets_equal_trying_every_start():
    # Texts of made-up pieces of credentials.
    rng = random.Random(13)
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "=", ":", " ", '"', "'", "é", "x", "\n", "hunter2", "-"]
    for _ in range(5_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert [s[:3] for s in secrets.find_spans(text) if s[0] != "novel"] == plain_secrets(text), text


def test_token_files_equal_splitting_at_separators(spark, tmp_path):
    rng = np.random.default_rng(14)
    expected = set()
    for name in ("one", "two", "three"):
        ids = rng.integers(0, 12, 3_000)
        (tmp_path / name).write_bytes(ids.astype("<u2").tobytes())
        ends = [*np.flatnonzero(ids == 0).tolist(), *([] if ids[-1] == 0 else [len(ids)])]
        expected |= {(name, i, before + 1, end - before - 1) for i, (before, end) in enumerate(zip([-1, *ends], ends))}
    found = token_files.document_tokens(spark, str(tmp_path), 0, block_tokens=128).collect()
    assert len(found) == len(expected) and {(r["file"].rsplit("/", 1)[1], r["document"], r["start"], r["n_tokens"]) for r in found} == expected
