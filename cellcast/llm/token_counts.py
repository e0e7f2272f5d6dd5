"""Token counts through a cache keyed by content and tokenizer digests.

A text is counted once for each tokenizer, ever: its normalised content and
the tokenizer file are hashed, the digests are joined to the stored counts,
and only the distinct contents without a count are encoded and appended to
the cache. Copies in the corpus and texts of earlier runs cost a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellcast.sources.shipping import ship_package
from cellcast.sources.workspace import scratch_path

CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"

#: Counts of single words that a worker keeps before it starts afresh, texts
#: that it counts together, and words that it encodes together.
WORDS_KEPT, TEXTS_TOGETHER, WORDS_TOGETHER = 300_000, 200, 5_000


@lru_cache(maxsize=4)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=4)
def _word_counts(definition: str) -> dict[str, int]:
    return {}


def token_counts(texts: list[str], definition: str, white_space_dropped: bool) -> list[int]:
    """Tokens of each text, without added special tokens."""
    tokenizer = _tokenizer(definition)
    if not white_space_dropped:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    known = _word_counts(definition)
    if len(known) > WORDS_KEPT:
        known.clear()
    # Only ASCII white space is split on here; the tokenizer sees to any other.
    split = [text.encode("utf-8").split() for text in texts]
    new = list(set().union(*split).difference(known))
    # Encoded in one go, with an added token between words to tell them apart;
    # words that hold such a token themselves are encoded alone.
    added = {token.content: ident for ident, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    marks = [token.encode() for token in added]
    held = b" ".join(new)
    alone = [word for word in new if any(m in word for m in marks)] if any(m in held for m in marks) else []
    alone = alone if added else new
    for word in alone:
        known[word] = len(tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids)
    new = [word for word in new if word not in known]
    for start in range(0, len(new), WORDS_TOGETHER):
        part = new[start : start + WORDS_TOGETHER]
        mark, ident = next(iter(added.items()))
        joined = mark.join([word.decode("utf-8") for word in part]) + mark
        encoded = tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0]
        ends = np.flatnonzero(np.array(encoded.ids) == ident)
        known.update(zip(part, (np.diff(ends, prepend=-1) - 1).tolist()))
    return [sum(map(known.__getitem__, words)) for words in split]


def normalised(text: Column, white_space_dropped: bool) -> Column:
    """The content that decides the count: runs of white space are one space where they make no token."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " ") if white_space_dropped else text


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(CACHE_SCHEMA).parquet(path) if exists else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    cache_path: str | None = None,
    white_space_dropped: bool = False,
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8 length) and ``n_tokens`` of every whole text.

    ``tokenizer_path`` is a file of the tokenizers library. Set
    ``white_space_dropped`` for tokenizers that discard white space, so that
    no token spans two words: contents then compare equal whatever their
    spacing, and each distinct word is encoded once per worker. The cache is
    a Parquet folder that later runs may share; without ``cache_path`` it is
    a new one for this run. A NULL text counts as empty, with 0 bytes and
    the tokens of an empty text. Repeated rows get equal counts; existing
    columns of the two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cache_path = cache_path or scratch_path(spark, "token-counts")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{white_space_dropped}\n{definition}".encode()).hexdigest()
    sent = spark.sparkContext.broadcast(definition)  # one tokenizer file, a few MB whatever the corpus

    content = normalised(F.col(text_col), white_space_dropped)
    known = _read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("content")
    misses = (
        docs.select(F.sha2(content, 256).alias("content"), F.coalesce(text_col, F.lit("")).alias("text"))
        .join(known, "content", "left_anti")
        .dropDuplicates(["content"])
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (large.slice(at, TEXTS_TOGETHER) for large in batches for at in range(0, large.num_rows, TEXTS_TOGETHER)):
            counts = token_counts(batch.column(1).to_pylist(), sent.value, white_space_dropped)
            digests = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), digests, pa.array(counts, pa.int64())],
                names=["tokenizer", "content", "n_tokens"],
            )

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    # An append that was run twice stores equal counts twice; any of them serves.
    stored = (
        _read_cache(spark, cache_path).where(F.col("tokenizer") == version)
        .groupBy(F.col("content").alias("_content")).agg(F.max("n_tokens").alias("n_tokens"))
    )
    return (
        docs.drop("n_tokens")
        .withColumn("n_bytes", F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long"))
        .withColumn("_content", F.sha2(content, 256))
        .join(stored, "_content", "left")
        .drop("_content")
    )
