"""Delivered files in a folder, loaded and refreshed end to end."""

import datetime as dt
import json

import pytest
from salesmart.operators.gates import GateError
from salesmart.plans import jobs
from salesmart.sources.tables import SourceFolder, create_namespace, overwrite_table, qualified

LOADED = dt.datetime(2018, 1, 2, 3)
FILES = ("customer_workbooks", "product_csv_files", "order_json_files")


@pytest.fixture(scope="module")
def landing(spark, data_root, tmp_path_factory):
    """The delivered files, written out below a folder whose name has spaces."""
    root = tmp_path_factory.mktemp("landing") / "new files of today"
    for name in FILES:
        for file in SourceFolder(spark, f"{data_root}/sf0.001").table(name).collect():
            path = root / file.file_name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file.body if isinstance(file.body, (bytes, bytearray)) else file.body.encode())
    (root / "notes.txt").write_text("not a delivery")
    return str(root)


def tables(spark, namespace, names):
    return {name: spark.table(qualified(namespace, name)) for name in names}


def test_a_folder_loads_like_its_files(spark, landing, sf_small):
    given = [SourceFolder(spark, sf_small).table(name) for name in FILES]
    from_folder, from_tables = jobs.fresh_namespace("raw"), jobs.fresh_namespace("raw")
    counts = jobs.ingest_landing(spark, landing, from_folder, "run", LOADED, check_headers=True).collect()
    assert counts == jobs.ingest_job(spark, *given, from_tables, "run", LOADED).collect()
    expected = tables(spark, from_tables, jobs.RAW_TABLES)
    for name, loaded in tables(spark, from_folder, jobs.RAW_TABLES).items():
        assert jobs.same_rows(loaded, expected[name])


def test_full_refresh_stops_before_the_sales_tables(spark, landing, data_root):
    """These workbooks hold records without a customer ID, which the key gate rejects."""
    files = jobs.landing_files(spark, landing)
    files = [SourceFolder(spark, f"{data_root}/sf0.01").table("customer_workbooks"), *files[1:]]
    raw, sales = jobs.fresh_namespace("raw"), jobs.fresh_namespace("sales")
    create_namespace(spark, sales)
    for name in jobs.SALES_TABLES:
        overwrite_table(spark.range(3), qualified(sales, name))
    with pytest.raises(GateError, match="Null value found in key: customer_id"):
        jobs.full_refresh(spark, *files, raw, sales, "run", LOADED)
    assert all(table.columns == ["id"] and table.count() == 3 for table in tables(spark, sales, jobs.SALES_TABLES).values())
    assert all(table.count() for table in tables(spark, raw, jobs.RAW_TABLES).values())


def test_full_refresh_can_check_headers(spark, landing):
    workbooks, csv_files, json_files = jobs.landing_files(spark, landing)
    # A delivery without the expected columns, made up for the test.
    moved = spark.createDataFrame([("moved.csv", bytearray(b"Category,Product ID\nTables,FUR-TA-1\n"))], csv_files.schema)
    raw = jobs.fresh_namespace("raw")
    with pytest.raises(jobs.HeaderError, match="moved.csv"):
        jobs.full_refresh(spark, workbooks, csv_files.union(moved), json_files, raw, raw, "run", LOADED, check_headers=True)
    assert not spark.catalog.databaseExists(raw)
