"""Invented texts for the corpus tests."""

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("", "dan", "fel", "gor", "lim", "pat", "sur", "vex")]


def prose(seed, words, vocabulary=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) for _ in range(words))


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)
