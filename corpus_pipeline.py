"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a DataFrame; ``run`` writes
every stage's result to the shared checkpoint folder and reads it again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.llm import exact_copies, near_copies, packing, queries, secrets, toxicity
from logsleuth.session import checkpoint_root, new_run_dir
from logsleuth.sources.tables import read_table

_SCORE, _ROW = "_toxicity", "_row"


def _kept(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents whose doc_id is marked as kept; all columns stay as they are."""
    kept = labelled.where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity grammar, learned from the labelled ones among them, rejects."""
    checkpoint_root(spark)
    scored = toxicity.score_texts(docs, queries.document_grammar(docs, sf_dir), score=_SCORE)
    return scored.where(F.col(_SCORE) < queries.TOXIC_FROM).drop(_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one row of it where it was delivered repeatedly."""
    kept = exact_copies.exact_copies(docs).where("kept").select(F.concat_ws(":", "doc_id", "text_sha256").alias(_ROW)).distinct()
    # Equal rows are combined within each task first, so many of them never meet in one.
    rows = docs.withColumn(_ROW, F.concat_ws(":", "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256))).dropDuplicates([_ROW])
    return rows.join(kept, _ROW, "left_semi").drop(_ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 % of their shingles or more."""
    return _kept(docs, near_copies.near_copies(docs, similar=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; one row per piece."""
    return packing.pack_documents(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    target = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
