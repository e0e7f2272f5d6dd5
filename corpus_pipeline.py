"""From raw documents to a tokenised training set, in five stages.

Low-quality documents go, one document of each group of near-duplicates
stays, personal data is replaced, sources are mixed to their weights, and
the texts are encoded. Each stage works on all that the one before it kept
and is written as Parquet, so a run that loses executors repeats at most one
stage's lost tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.bpe import encode_and_decode
from cellcast.llm.mixing import mix_sources
from cellcast.llm.near_duplicates import drop_near_duplicates
from cellcast.llm.personal_data import find_personal_data
from cellcast.llm.quality_classifier import classify_quality
from cellcast.llm.queries import WORD_BPE
from cellcast.sources.tables import read_table
from cellcast.sources.workspace import stage_table


#: Columns that the stages read; all others pass through them under other names.
READ = ("doc_id", "text", "source")


def shielded(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with names that no operator uses for its results, and what restores their own names."""
    names = {name: name if name in READ else f"_own_{at}" for at, name in enumerate(docs.columns)}
    return docs.select([F.col(f"`{own}`").alias(safe) for own, safe in names.items()]), [
        F.col(safe).alias(own) for own, safe in names.items()
    ]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    safe, own = shielded(docs)
    return classify_quality(safe).where("kept").select(*own)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and ``n_chars`` counted anew."""
    safe, own = shielded(docs)
    redacted = find_personal_data(safe).withColumn("text", F.col("redacted")).select(*own)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    safe, own = shielded(docs)
    passes = mix_sources(safe).groupBy("doc_id").agg(F.max("passes").alias("_passes")).where("_passes > 0")
    taken = safe.alias("d").join(passes.alias("p"), F.expr("d.doc_id <=> p.doc_id")).select("d.*", "_passes")
    return taken.withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), "_passes"))).select(*own)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)
    return encode_and_decode(docs.select(*READ), path).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", redact),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder, each written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
