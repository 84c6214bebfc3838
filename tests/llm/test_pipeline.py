import corpus_pipeline
from salesmart.llm.packing import pack
from tests.llm.texts import WORDS, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    item, copied = prose(500, 40), prose(600, 120)
    other = [word[::-1] + "x" for word in WORDS]
    texts = {i: ("Shared notice\n" if i < 12 else "") + prose(i, 90, other if i % 2 else WORDS) for i in range(40)}
    texts |= {50: copied, 51: copied + " end", 52: prose(7, 60) + "\n" + item, 53: None, 54: "123", 55: ""}
    rows = [(i, text, "two" if i < 40 and i % 2 else "one", None, len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], COLUMNS).dtypes, name
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept) == {*range(40), 50}
    assert [i for i, text in kept.items() if "Shared notice" in text] == [0]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.count() == pack(docs).count()


def test_one_of_many_copies_keeps_its_text(spark, tmp_path):
    copied, shared = prose(1, 60) + "\n\n" + prose(2, 60), prose(3, 80) + "\n" + prose(4, 80)
    texts = [copied] * 12 + [f"{shared}\n{word}" for word in WORDS[:12]]
    rows = [(i, text, "one", None, len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {row.doc_id: row.text for row in docs.collect()}
    assert kept[0] == copied and kept[12] == texts[12]
    assert not set(kept) & set(range(1, 12)) and all(text.strip() for text in kept.values())


def test_repeated_rows_stay_once(spark):
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (3, prose(1, 60)), (4, prose(4, 60)), (4, prose(5, 60))]
    docs = spark.createDataFrame([(i, text, "one", None, len(text)) for i, text in texts], COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == sorted({*texts} - {texts[3]})


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
