from pyspark.sql import functions as F

from salesmart.llm.language import fit, predict
from tests.llm.texts import WORDS, frame, prose

OTHER = [word[::-1] + "x" for word in WORDS]


def labelled(first, count):
    return [(i, prose(i, 60, words), name) for i in range(first, first + count) for name, words in (("one", WORDS), ("two", OTHER))]


def test_held_out_texts_get_their_language(spark):
    model = fit(frame(spark, [*labelled(0, 30), (1, None, "one"), (2, "text", None)], "doc_id long, text string, lang string"))
    assert set(model) == {"one", "two"}
    tests = frame(spark, labelled(100, 30), "doc_id long, text string, lang string")
    rows = tests.select("lang", predict(spark, model, F.col("text")).alias("p")).collect()
    assert sum(row.lang == row.p.lang_pred for row in rows) >= 58
    assert all(0 <= row.p.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark):
    model = fit(frame(spark, labelled(0, 5), "doc_id long, text string, lang string"))
    odd = frame(spark, [(1, None), (2, ""), (3, "12 !? 7 ½ ②"), (4, prose(1, 50_000))])
    rows = odd.select("doc_id", predict(spark, model, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [row.p.lang_pred for row in rows] == ["und", "und", "und", "one"]
    assert [row.p.accepted for row in rows] == [False, False, False, True]
    unlearned = fit(frame(spark, [], "doc_id long, text string, lang string"))
    assert frame(spark, [(1, "a")]).select(predict(spark, unlearned, F.col("text")).alias("p")).first().p.lang_pred == "und"
