"""Corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it wrote, and writes the documents it leaves
for the next one: quality rules, line dedup, SimHash near-dedup, mixing the
sources to their target weights, and SentencePiece encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.line_dedup import dedup_lines
from marquee.llm.mixing import cycled_weights, mix, running_text
from marquee.llm.pieces import encode, model_path
from marquee.llm.quality import judge
from marquee.llm.simhash import keep_one_of_each
from marquee.llm.words import BLANKS, rows_where
from marquee.sources.tables import keep


def _with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents in ``doc`` with ``clean_text`` as their text."""
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents the rules reject, and lines their source repeats."""
    return _with_text(rows_where(judge(docs), F.col("kept"), "doc", "clean_text"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops repeated lines, and documents that brought no line of their own."""
    own_lines = F.btrim("clean_text", F.lit(BLANKS)) != ""
    return _with_text(rows_where(dedup_lines(docs), own_lines, "doc", "clean_text"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or samples documents until each source has its share, running text first."""
    return mix(docs, cycled_weights(docs), share=1.5, max_copies=2, preference=running_text(F.col("text")))


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs, model_path()).select("doc.doc_id", "doc.lang", "doc.source", "ids", "n_ids", "lossless")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mixing),
    ("SentencePiece encoding and decoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each writes its result and the next
    one reads it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
