"""The operators applied to the ``documents`` and ``pages`` of a table folder.

Each function takes a SparkSession and the folder and returns one row per
document or page. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import bpe, html_text, license_scan, mixing, near_duplicates, personal_data
from cellcast.llm import quality_rules as rules
from cellcast.llm import token_counts as tokens
from cellcast.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = rules.apply_rules(_documents(spark, root).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = tokens.count_tokens(
        _documents(spark, root).select("doc_id", "text"), _tokenizer(tokenizer_path), cache_path=cache_path, white_space_dropped=True
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    mixed = mixing.mix_sources(_documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.scan_licenses(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "licenses", "dice", "notices"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, root))


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    encoded = bpe.encode_and_decode(_documents(spark, root).select("doc_id", "text"), _tokenizer(tokenizer_path))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(F.col(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the fixed patterns by kind, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, root).select("doc_id", "text"))
    counts = [
        F.size(F.filter("base_spans", _of_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
