from decimal import Decimal

import pytest

from salesmart.operators import gates


def test_unique_key_gate(spark):
    dup = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    null = spark.createDataFrame([(1,), (None,)], "id long")
    ok = spark.createDataFrame([(1,), (2,)], "id long")
    assert gates.unique_key_gate(dup, "id", "t").first()["message"] == "Duplicate value found for key: id"
    assert gates.unique_key_gate(null, "id", "t").first()["message"] == "Null value found in key: id"
    both = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    r = gates.unique_key_gate(both, "id", "t").first()
    assert (r["null_keys"], r["duplicate_keys"], r["message"]) == (1, 1, "Null value found in key: id")
    gates.enforce(gates.unique_key_gate(ok, "id", "t"))
    with pytest.raises(gates.GateError, match="Duplicate value found for key: id"):
        gates.enforce(gates.unique_key_gate(dup, "id", "t"))


def test_row_count_and_total_gates(spark):
    two = spark.createDataFrame([(1, Decimal("10.00")), (2, None)], "id long, profit decimal(18,2)")
    one = spark.createDataFrame([(1, Decimal("9.00"))], "id long, total_profit decimal(18,2)")
    r = gates.row_count_gate(two, one).first()
    assert r["message"] == "Row-count reconciliation failed: source=2, target=1"
    t = gates.total_gate(two, one).first()
    assert t["message"] == "Profit reconciliation failed: detail=10.00, aggregate=9.00"
    empty = spark.createDataFrame([], "total_profit decimal(18,2)")
    nulls = spark.createDataFrame([(None,)], "profit decimal(18,2)")
    assert gates.total_gate(nulls, empty).first()["passed"]


def test_required_columns(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(gates.GateError, match="^Missing required columns: country, name$"):
        gates.check_required_columns(df, ["name", "id", "country"])
    frame = gates.required_columns_gate(spark, {"t": (df, ["id", "Name"])}).first()
    assert (frame["missing_columns"], frame["passed"]) == ("Name", False)


def test_composite_key_gate(spark):
    def check(*rows):
        return gates.composite_key_gate(spark.createDataFrame(rows, "a string, b string"), ["a", "b"], "t").first()

    assert check(("A", "BC"), ("AB", "C"), ("", "C"), ("a", "BC"))["passed"]
    assert check(("A", "B"), ("A", "B"), ("A", "C"))["message"] == "Duplicate value found for key: a, b"
    r = check(("A", None), ("A", None), ("B", "C"), ("B", "C"))
    assert (r["null_keys"], r["duplicate_keys"], r["message"]) == (2, 1, "Null value found in key: a, b")
