"""Name the language of a text by which language's sample compresses it best."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
DICTIONARY_BYTES = 32_768
DICTIONARIES = 3
PASSAGE_CHARS = 512
LEVEL = 9
CHUNK_BYTES = 4096
NARROW_MARGIN = 0.02
REJECT_MARGIN = 0.002
#: How fast the score nears 1 as the margin over the other languages grows.
SCORE_SLOPE = 50.0

NOT_LETTERS = re.compile(r"[\W\d_]+")

Model = dict[str, list[bytes]]


def letters_only(text: str) -> str:
    """Lower-case words joined by single spaces, without digits and punctuation; empty if no letter is left."""
    words = NOT_LETTERS.sub(" ", text.lower()).strip()
    return words if any(map(str.isalpha, words)) else ""


def fit(
    df: DataFrame,
    text: str = "text",
    language: str = "lang",
    dictionary_bytes: int = DICTIONARY_BYTES,
    dictionaries: int = DICTIONARIES,
    passage_chars: int = PASSAGE_CHARS,
) -> Model:
    """Sample each language's labelled texts into raw-content dictionaries.

    The sample is bounded by ``dictionaries * dictionary_bytes`` of letters per language, whatever the
    input: one passage of ``passage_chars`` from each of as many texts, chosen by hash. Rows without text
    or label are left out; without any labelled text the model knows no language.
    """
    passages = 2 * dictionaries * dictionary_bytes // passage_chars
    draw = F.xxhash64(F.col(text))
    at = F.lit(1) + F.pmod(draw, F.greatest(F.length(text) - passage_chars, F.lit(1)))
    ranked = Window.partitionBy("language").orderBy("draw", "passage")
    sample = (
        df.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
        .select(F.col(language).alias("language"), draw.alias("draw"),
                F.substring(F.col(text), at.cast("int"), F.lit(passage_chars)).alias("passage"))
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= passages)
        .orderBy("language", "rank").collect()
    )
    words: dict[str, list[str]] = defaultdict(list)
    for row in sample:
        words[row.language].append(letters_only(row.passage))
    model = {}
    for name, found in sorted(words.items(), key=lambda item: (-len(item[1]), item[0])):
        parts = [" ".join(found[i::dictionaries]).encode()[-dictionary_bytes:] for i in range(dictionaries)]
        model[name] = [part if len(part) >= 8 else part.ljust(8) for part in parts]
    return model


class Classifier:
    """Compressed size of a text under each language's dictionaries."""

    def __init__(self, model: Model, level: int = LEVEL):
        self.names = list(model)
        self.rounds = [
            [
                zstandard.ZstdCompressor(
                    level=level, write_checksum=False, write_content_size=False, write_dict_id=False,
                    dict_data=zstandard.ZstdCompressionDict(part, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                )
                for part in parts
            ]
            for parts in zip(*model.values())
        ]

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and the share by which the next language's size is larger."""
        data = letters_only(text or "").encode()
        if not data or not self.names:
            return UNDETERMINED, 0.0, 0.0
        chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
        sizes = np.zeros(len(self.names))
        for compressors in self.rounds:
            sizes += [sum(len(one.compress(chunk)) for chunk in chunks) for one in compressors]
            best = int(sizes.argmin())
            over = sizes / sizes[best] - 1
            margin = float(np.delete(over, best).min()) if len(over) > 1 else 1.0
            if margin >= NARROW_MARGIN:
                break
        return self.names[best], float(1 / np.exp(-SCORE_SLOPE * over).sum()), margin


def predict(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct of lang_pred, score and accepted for each whole text.

    Texts are read in chunks that a dictionary still covers; while the margin is narrow, the language's
    further dictionaries are asked as well. A null text, or one without a letter, gives ``und`` with score
    0. ``accepted`` is false for those and where the margin stays under ``REJECT_MARGIN``: the sizes tie.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value)
        for texts in batches:
            found = pd.DataFrame(map(classifier.classify, texts), columns=["lang_pred", "score", "margin"])
            found["accepted"] = found.pop("margin") >= REJECT_MARGIN
            yield found

    return identify(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter that is held out to measure accuracy."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
