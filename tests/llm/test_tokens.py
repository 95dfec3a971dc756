"""Search, token encoding, token files, packing and the pipeline."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsleuth.llm import nearest, packing, piece_codec, queries, token_files, token_pieces

ODD_TEXTS = ["", " ", "a  b", "\n", "a \n  b\n\n c", "▁▁a", "é日本語 кошка 😀", "don't I'll", "<s> <|endoftext|>", "=====  ====", "\x00x", "a\x1cb\x85 c"]


def random_texts(n):
    rng = random.Random(1)
    pieces = [" ", "  ", "\n", "ab", "The", "Éç", ".", ",", "'s", "!?", "日", "😀", "12", "\t", "=", "ing"]
    return ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(n)] + ["word " * 30_000]


def test_piece_codec_equals_the_library():
    import sentencepiece

    path = queries.tokenizer_path("piece_bpe_32k.model")
    codec, model = piece_codec.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in random_texts(4000):
        ids = model.encode(text, add_eos=True)
        assert list(codec.encode(text)) == ids
        assert codec.decode(ids) == model.decode(ids)


def test_byte_encoder_equals_the_library():
    from tokenizers import Tokenizer

    path = queries.tokenizer_path("byte_bpe_50k.json")
    encoder, model = token_pieces.ByteEncoder(path), Tokenizer.from_file(path)
    model.encode_special_tokens = True
    for text in random_texts(4000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_encode_texts(spark):
    rows = spark.createDataFrame([(1, None, 5), (1, "a b", 6), (None, "a b", 7)], "doc_id long, text string, ids int")
    found = piece_codec.encode_texts(rows, queries.tokenizer_path("piece_bpe_32k.model")).collect()
    assert sorted((str(r["doc_id"]), len(r["ids"]), r["decoded"]) for r in found) == [("1", 1, ""), ("1", 3, "a b"), ("None", 3, "a b")]


@pytest.mark.parametrize("limit", [5, 1_000])
def test_nearest_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(nearest, "TILE", 16)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (350, 40)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 40), (1050, [None] * 40), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(nearest.usable(F.col("embedding")))
    table = table.withColumn("embedding", nearest.integer_components(F.col("embedding")))
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0, limit).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 350, 50):
        others = sorted((-int(whole[q] @ whole[i]), i) for i in range(350) if i != q)[:limit]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)}
    assert {tuple(r) for r in found} == expected


def least_bins(items, capacity):
    best = len(items)

    def place(at, room):
        nonlocal best
        if len(room) >= best:
            return
        if at == len(items):
            best = len(room)
            return
        for i in range(len(room)):
            if room[i] >= items[at]:
                place(at + 1, [r - items[at] * (k == i) for k, r in enumerate(room)])
        place(at + 1, [*room, capacity - items[at]])

    place(0, [])
    return best


def test_packing_is_optimal_for_small_sets():
    rng = random.Random(4)
    for _ in range(60):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 8))), reverse=True)
        fillings = packing.complete_bins(collections.Counter(items), 20)
        packed = collections.Counter()
        for filling in fillings:
            assert sum(length * n for length, n in filling.lengths) <= 20
            for length, n in filling.lengths:
                packed[length] += n * filling.repeats
        assert packed == collections.Counter(items)
        assert sum(f.repeats for f in fillings) == least_bins(items, 20)


def test_packed_documents_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path("byte_bpe_50k.json")
    texts = dict(enumerate([*random_texts(300)[:-1], None, "many words " * 900, "copy", "copy"]))
    found = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, 256).collect()
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in texts.items():
        ids, at = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for piece, r in enumerate(sorted(by_document[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (piece, at, zlib.crc32(ids[at : at + r["length"]].tobytes()))
            assert piece == 0 or r["length"] == 256
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files(spark, tmp_path, block):
    files = {"a.bin": [1, 2, 9, 9, 3, 3, 3, 3, 9], "b.bin": [5, 5, 9, 7], "c.bin": [], "d.bin": [4, 4], "e.bin": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    found = token_files.document_tokens(spark, str(tmp_path), 9, block_tokens=block).collect()
    assert sorted((os.path.basename(r["file"]), r["document"], r["start"], r["n_tokens"]) for r in found) == [
        ("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 4), ("b.bin", 0, 0, 2), ("b.bin", 1, 3, 1), ("d.bin", 0, 0, 2), ("e.bin", 0, 0, 0),
    ]


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = docs.withColumns({"score": F.lit(1), "kept": F.lit("no"), "digest": F.lit(2), "id": F.lit(3)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, sf0001)
        assert kept.columns == extra.columns, name
        assert 0 < kept.count() <= docs.count(), name
        assert stage(spark, extra.limit(0), sf0001).count() == 0, name
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= packing.CAPACITY
