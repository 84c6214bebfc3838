"""Fingerprints of whole texts that follow their edit distance, built from SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 2
#: Where no spaces part the words, each character counts as one, and a run has more of them.
GRAM_CHARACTERS = 4
CLASS_BITS = 6
#: A packed value holds 32 bits of hash above 31 bits of word position.
HASH_BITS, POSITION_BITS = 32, 31
UNSPACED = r"\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
WORD_BREAK = rf"\s+|(?<=[{UNSPACED}])"
#: All characters of the unspaced scripts lie from here on.
FIRST_UNSPACED = 0x0E00
MOST_RANGES = 4096
ROWS_PER_RANGE = 50_000


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``then``."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def hash_part(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - HASH_BITS)


def pack(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(position.cast("long"))


def high(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def low(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def class_of(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS + HASH_BITS - CLASS_BITS)


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def numbered_repeats(grams: Column) -> Column:
    """From sorted (gram, position) values, those after a gram's first, hashed with their number.

    The second, third, ... occurrence of a gram get different hashes, so a text counts how often it repeats.
    """
    repeats = F.filter(grams, lambda x, i: same(high(F.get(grams, i - 1)), high(x)))

    def numbered(rest: Column) -> Column:
        starts = F.filter(
            F.transform(rest, lambda x, i: F.when(~same(high(F.get(rest, i - 1)), high(x)), i)),
            lambda i: i.isNotNull(),
        )
        return let(starts, lambda runs: F.flatten(F.transform(runs, lambda start, run: F.transform(
            F.sequence(start, F.coalesce(F.get(runs, run + 1), F.size(rest)) - 1),
            lambda i: pack(hash_part(high(F.get(rest, i)), i - start), low(F.get(rest, i))),
        ))))

    return let(repeats, numbered)


def least(values: Column) -> Column:
    """The two smallest values of each class, from sorted ones."""
    return F.filter(values, lambda x, i: ~same(class_of(F.get(values, i - 2)), class_of(x)))


def least_grams(grams: Column) -> Column:
    """The two smallest occurrence-numbered grams of each class; a first occurrence keeps its gram's hash."""
    firsts = F.filter(grams, lambda x, i: ~same(high(F.get(grams, i - 1)), high(x)))
    return let(F.sort_array(F.concat(let(firsts, least), numbered_repeats(grams))), least)


def tuples(least: Column) -> Column:
    """One value per class: its number, and a hash of its one or two grams in the order of the text."""

    def joined(x: Column, i: Column) -> Column:
        after = F.get(least, i + 1)
        pair = F.when(low(x) < low(after), hash_part(high(x), high(after))).otherwise(
            hash_part(high(after), high(x)))
        value = F.when(class_of(after) == class_of(x), pair).otherwise(hash_part(high(x)))
        opens = ~same(class_of(F.get(least, i - 1)), class_of(x))
        return F.when(opens, F.shiftleft(class_of(x), HASH_BITS).bitwiseOR(value))

    return F.filter(F.transform(least, joined), lambda x: x.isNotNull())


def fingerprint(text: Column) -> Column:
    """Order MinHash of a whole text, as an array of at most ``2 ** CLASS_BITS`` longs.

    Each run of ``GRAM_WORDS`` words, or ``GRAM_CHARACTERS`` characters in scripts without spaces, is hashed with its occurrence number, and the hash also deals it to a
    class. The two smallest of a class, taken in the order they have in the text, are hashed to one value.
    So the array changes with what is replaced and with what is moved. A null text counts as empty; the
    empty text has a fingerprint of its own. Equal texts have equal fingerprints.
    """
    words = F.split(F.coalesce(text, F.lit("")), WORD_BREAK)

    def gram(words: Column, word: Column, i: Column) -> Column:
        alone = (F.length(word) == 1) & (F.ascii(word) >= FIRST_UNSPACED)
        following = [F.get(words, i + j) for j in range(1, GRAM_CHARACTERS)]
        return hash_part(word, *following[:GRAM_WORDS - 1], *(F.when(alone, x) for x in following[GRAM_WORDS - 1:]))

    def grams(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda word, i: pack(gram(words, word, i), i)))

    return let(words, lambda w: let(grams(w), lambda g: let(least_grams(g), tuples)))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the root of the share of classes with equal values, as each value joins two grams."""
    classes = [F.transform(x, lambda value: F.shiftright(value, HASH_BITS)) for x in (a, b)]
    return F.sqrt(F.size(F.array_intersect(a, b)) / F.size(F.array_union(*classes)))


def as_text(values: Column) -> Column:
    return F.array_join(F.transform(values, lambda value: F.lower(F.hex(value))), ".")


def with_next_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``next_key``: the following row's key in ascending order; the last row gets the first key.

    Keys must be distinct and not null. Rows are cut into ranges of keys. The first key of a range is also
    sent to the range before it, so each range finds its successors alone and no task sorts all keys.
    """
    rows = df.count()
    ranges = min(MOST_RANGES, rows // ROWS_PER_RANGE + 1)
    shares = F.array(*(F.lit(i / ranges) for i in range(ranges)))
    cuts = df.agg(F.min(key), F.percentile_approx(key, shares, 10 * MOST_RANGES)).first()
    firsts = sorted({cuts[0], *(cuts[1] or [])}) if rows else [0]
    known = F.array(*map(F.lit, firsts))
    own = let(known, lambda keys: F.size(F.filter(keys, lambda first: first <= F.col(key))))
    before = F.when(F.col("range") == 1, F.lit(len(firsts))).otherwise(F.col("range") - 1)
    sent = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")))
    guest = F.array(F.struct(before.alias("range"), F.lit(True).alias("guest")))
    order = Window.partitionBy("at.range").orderBy("at.guest", key)
    return (
        df.withColumn("range", own)
        .withColumn("at", F.explode(F.when(F.col(key).isin(firsts), F.concat(sent, guest)).otherwise(sent)))
        .withColumn("next_key", F.lead(key).over(order))
        .filter(~F.col("at.guest")).drop("at", "range")
    )


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each document with an edited copy, whose last quarter is the next document's beginning.

    Shows on every text how the fingerprint tells an edit from another document.
    """
    read = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = read.withColumn("print", fingerprint(F.col("text")))
    sizes = read.select("doc_id", F.length("text").alias("n_chars"))
    wanted = with_next_key(sizes, "doc_id").select(
        F.col("doc_id").alias("for_id"), F.col("next_key").alias("doc_id"),
        F.floor(F.col("n_chars") / 4).cast("int").alias("replaced"))
    heads = documents.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), "replaced", F.col("print").alias("next_print"),
        F.substring(F.col("text"), F.lit(1), F.col("replaced")).alias("head"))
    edited = documents.join(heads, "doc_id").select(
        "doc_id", F.length("text").alias("n_chars"), "print", "next_print",
        F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - F.col("replaced")), "head").alias("edited"))
    both = edited.withColumn("edited_print", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
