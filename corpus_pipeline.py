"""Prepare the ``documents`` table for training, one stage after the other.

Junk goes first, then repeated lines, then near copies; what remains is mixed
by source and packed into training sequences. Each stage works on everything
that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipscope.llm.components import stored
from tipscope.llm.lines import remove_repeated_lines
from tipscope.llm.mixing import mix_sources
from tipscope.llm.near_documents import similar_documents
from tipscope.llm.packing import pack
from tipscope.llm.quality import describe, fit_quality, score_quality
from tipscope.llm.tokens import count_tokens


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, which learns from the ``labels`` table."""
    described = describe(docs)
    trees = fit_quality(described, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(score_quality(described, trees).where("predicted = 1").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those left without any text go."""
    rest = remove_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return docs.join(similar_documents(docs, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix in which large sources give less than their share and small ones up to two epochs."""
    counted = stored(count_tokens(docs.select("doc_id", "lang", "source", "text"), keep_text=False))
    return docs.join(mix_sources(counted).select("doc_id"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every token's place in training sequences of 512 to 8,192 tokens."""
    return pack(count_tokens(docs.select("doc_id", "text"), keep_text=False))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
