"""Byte-level BPE token ids, the exact length histogram of a corpus, and its totals for every context limit."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import Stager

#: Splits a text into the pieces that byte pairs are merged in.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Gives the same pieces, faster, where no two white-space characters stand together.
NARROW_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""
WIDE_SPACE = re.compile(r"\s\s")
#: White space so long that the split pattern, which looks ahead from each character, would run out of memory.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RANK_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
LENGTHS_PER_BAND = 4096

Vocabulary = tuple[bytes, dict[str, int]]


class Encoder:
    """Encodes texts to token ids from a vocabulary: a rank file's content, and whole tokens with their ids."""

    def __init__(self, vocabulary: Vocabulary):
        ranks, self.added = vocabulary
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.any_space, self.narrow_space = map(self.encoding, (SPLIT_PATTERN, NARROW_PATTERN))
        self.whole = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")

    def encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.merges, special_tokens={})

    @cached_property
    def only_space(self) -> tiktoken.Encoding:
        return self.encoding(r"\s+")

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for found in self.whole.finditer(text):
            ids += [*self.encode_words(text[at:found.start()]), self.added[found[0]]]
            at = found.end()
        return ids + self.encode_words(text[at:]) if at else self.encode_words(text)

    def encode_words(self, text: str) -> list[int]:
        """A text without whole tokens. White space before a word leaves its last character to the word."""
        ids, at = [], 0
        for found in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = found.end() - (found.end() < len(text))
            ids += self.encode_short(text[at:found.start()]) + self.only_space.encode_ordinary(text[found.start():end])
            at = end
        return ids + self.encode_short(text[at:]) if at else self.encode_short(text)

    def encode_short(self, text: str) -> list[int]:
        return (self.any_space if WIDE_SPACE.search(text) else self.narrow_space).encode_ordinary(text)


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary's files, read where the job is started; tasks get their content."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as ranks, open(os.path.join(folder, VOCABULARY_FILE), "rb") as whole:
        return ranks.read(), {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}


def token_count(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """Number of token ids of each whole text; 0 for a null or empty one."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield texts.map(lambda text: len(encoder.encode(text))).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def length_histogram(df: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Documents per encoded length: (n_tokens, documents). Every row counts, repeated ones too."""
    counted = df.select(token_count(df.sparkSession, F.col(text), tokenizer_dir).alias("n_tokens"))
    return counted.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, from the length histogram alone.

    One row per length that occurs, read as a limit of ``n_tokens``:

    - ``documents``: documents of exactly this length; ``documents_longer``: those that the limit cuts
    - ``share_within``: share of documents that fit, so the first row at or over q is quantile q
    - ``tokens_within``: tokens of the documents that fit
    - ``tokens_truncated``: tokens left when each longer document is cut at the limit

    Between two rows the counts stay and ``tokens_truncated`` grows by ``documents_longer`` a token.
    Sums run within bands of lengths, then over the bands, so no task holds the whole histogram. An
    empty histogram gives no rows.
    """
    banded = histogram.withColumn("band", F.floor(F.col("n_tokens") / LENGTHS_PER_BAND))
    tokens = F.col("documents") * F.col("n_tokens")
    longer_bands = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every_band = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (
        banded.groupBy("band").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
        .select(
            "band",
            F.coalesce(F.sum("n").over(longer_bands), F.lit(0)).alias("n_above"),
            F.coalesce(F.sum("t").over(longer_bands), F.lit(0)).alias("t_above"),
            F.sum("n").over(every_band).alias("n_all"),
            F.sum("t").over(every_band).alias("t_all"),
        )
    )
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = banded.join(bands, "band").select(
        "n_tokens", "documents", "n_all", "t_all",
        (F.col("n_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (F.col("t_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("t_longer"),
    )
    within = F.col("t_all") - F.col("t_longer")
    return summed.select(
        "n_tokens", "documents", "documents_longer",
        (1 - F.col("documents_longer") / F.col("n_all")).alias("share_within"),
        within.alias("tokens_within"),
        (within + F.col("documents_longer") * F.col("n_tokens")).alias("tokens_truncated"),
    )


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Totals for every context limit over all documents; each text is encoded once."""
    lengths = length_histogram(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return context_totals(Stager(spark, "token-counts").stage(lengths, "lengths"))
