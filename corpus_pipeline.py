"""Training corpus from raw documents: poor texts go, repeated passages and
near-copies go, sources are mixed to their target weights, and what is left
is tokenised.

Each stage is a function of ``(spark, docs, tables_dir)`` and works on all that
the one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmetrics.llm import bpe, lines, mixing, quality, simhash
from callmetrics.llm.common import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.reject_poor(docs, table(spark, tables_dir, "labels"))


def delete_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without later copies of passages of 50 words or more; ``n_chars`` follows the text."""
    short = lines.delete_repeated_lines(docs)
    return short.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: a row for each time."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every row with its token ids, ready for training, and their number."""
    encoded = bpe.Codec(spark, bpe.default_rank_file()).encode_rows(docs.select("doc_id", "source", "text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", delete_repeats),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
