"""The operators applied to whole tables, each as a function of (spark, folder).

``folder`` holds ``documents``, ``embeddings``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.llm import exact_copies, licenses, near_copies, nearest, packing, passages, phrases, piece_codec, secrets, site_lines, toxicity
from logsleuth.session import checkpoint_root
from logsleuth.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding, by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").where(nearest.usable(F.col("embedding")))
    vectors = vectors.withColumn("embedding", nearest.integer_components(F.col("embedding")))
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    encoded = piece_codec.encode_texts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pages_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read_table(spark, folder, "pages")
    pages = pages.select("page_id", site_lines.host_of(F.col("url")).alias("host"), site_lines.html_lines(F.col("html")).alias("text"))
    return site_lines.drop_site_lines(pages)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices stand in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by form, all spans, and a digest of the spans with known forms."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in secrets.FORMS],
        F.sha2(secrets.spans_text(F.filter(spans, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the largest doc_id of its text."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near copies."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning and left for evaluation."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_grammar(docs: DataFrame, folder: str) -> toxicity.Grammar:
    """The toxicity grammar learned from the labelled documents that are not held out."""
    labels = read_table(docs.sparkSession, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return toxicity.learn_grammar(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, document_grammar(docs, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has, as counts and a digest."""
    cleaned = passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
