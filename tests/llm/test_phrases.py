"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from logsleuth.llm import phrases

DOCS = "doc_id long, lang string, text string, phrase string, total int"  # the last two clash with names used inside


def expected(rows, support, best):
    counts, words_of = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        ranked = []
        for phrase, a in found.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(p) > len(phrase) and inside(p) and 100 * b >= 80 * a for p, b in found.items()):
                continue
            cuts = [(2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


def found(spark, rows, shards=4, **options):
    docs = spark.createDataFrame([(i, lang, text, "x", 1) for i, (lang, text) in enumerate(rows)], DOCS).repartition(shards)
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_equals_a_full_count(spark, shards):
    rng = random.Random(5)
    vocabulary = ["New", "york", "CITY", "the", "of", "é t", "x-1", "Ünd", "a\x00b"]
    rows = []
    for _ in range(400):
        words = rng.choices(vocabulary, [5, 5, 3, 9, 9, 1, 1, 2, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "de", None, "und"]), text))
    rows += [("en", "new york city hall " * 50), ("en", None), ("fr", ""), ("fr", "...")] + [("es", "Hola amigo")] * 31
    assert found(spark, rows, shards, support=30, best=40) == expected(rows, 30, 40)


def test_empty_and_very_long_texts(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, None)]) == []
    rows = [("en", "one two three " * 100_000), ("en", "y" * 1_000_000)]
    assert found(spark, rows) == expected(rows, 30, 2_000)


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 4_000_000_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", many), ("en", "a", many), ("en", "b", many), ("en", "", many)], "lang string, phrase string, a long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert found(spark, []) == [("en", 1, "a b", many, many, many, many, 1_000_000)]
