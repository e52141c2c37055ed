"""Exports whose columns change, and sets of exports that are stored together or not at all."""

import pytest
from pyspark.sql import types as T

from churnkit.operators.exports import daily_usage_of_exports, read_exports
from churnkit.plans.io import bind_sources
from churnkit.sources.files import _spans_lines, read_export
from churnkit.sources.loads import Export, current_tables, load_exports, missing_values


def _days(exports):
    return {(r.account_id, str(r.date)): r.asDict() for r in daily_usage_of_exports(exports).collect()}


def test_exports_with_none_some_and_many_usage_columns(spark):
    none = spark.createDataFrame([("a", "2023-01-01"), ("b", "2023-01-01"), (None, "2023-01-01"), ("a", "junk")], "account_id string, date string")
    some = spark.createDataFrame([("2023-01-01", 2.9, "a", True), ("2023-01-02", -1.5, "a", None)], "date string, om_usage double, account_id string, app_usage boolean")
    many = spark.createDataFrame([("a", "2023/1/2", " 1.9 ", 4), ("a", "2023-01-02", "true", 3)], "account_id string, date string, om_usage string, new_usage long")
    days = _days([none, some, many])
    assert days == _days([many, none, some])
    assert days["b", "2023-01-01"]["events_all"] == days["b", "2023-01-01"]["categories_used"] == 0
    first, second = days["a", "2023-01-01"], days["a", "2023-01-02"]
    assert (first["om_usage"], first["app_usage"], first["new_usage"], first["events_all"], first["categories_used"]) == (2, 1, 0, 3, 2)
    assert (second["om_usage"], second["app_usage"], second["new_usage"], second["events_all"], second["categories_used"]) == (0, 0, 7, 7, 1)
    assert len(days) == 3 and all(r["events_all"] == 0 for r in _days([none]).values())
    with pytest.raises(ValueError, match="date"):
        daily_usage_of_exports([none, some.drop("date")])


def test_files_with_other_types_are_read_one_by_one(spark, scratch):
    paths = [f"{scratch}/{i}" for i in range(2)]
    spark.createDataFrame([("a", "2023-01-01", 1)], "account_id string, date string, om_usage int").write.parquet(paths[0])
    spark.createDataFrame([("a", "2023-01-01", "2")], "account_id string, date string, om_usage string").write.parquet(paths[1])
    assert _days(read_exports(spark, paths))["a", "2023-01-01"]["events_all"] == 3


NOTES = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


def _file(folder, name, text):
    path = f"{folder}/{name}.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return Export(path, NOTES)


def test_cells_keep_their_text_unless_it_is_a_null_token(spark, scratch):
    text = 'id,note\n1," padded, ""quoted""\nand é\tbroken "\n2,NA\n3, NA\n4,""\n5,\n6,na\nNA,nan\n'
    export = _file(scratch, "notes", text)
    read = lambda tokens: [tuple(r) for r in read_export(spark, export.path, NOTES, tokens).collect()]
    first = (1, ' padded, "quoted"\nand é\tbroken ')
    assert read(None) == [first, (2, None), (3, " NA"), (4, None), (5, None), (6, "na"), (None, None)]
    assert read(["NA"]) == [first, (2, None), (3, " NA"), (4, ""), (5, None), (6, "na"), (None, "nan")]


def test_a_large_export_is_shared_by_many_tasks(spark, scratch):
    rows = [(i, f'row {i}, "quoted"') for i in range(2000)]
    lines = [f'{i},"row {i}, ""quoted"""' for i, _ in rows]
    flat = _file(scratch, "flat", "\n".join(["id,note", *lines, ""]))
    broken = _file(scratch, "broken", "\n".join(["id,note", *lines, '2000,"two', 'lines"', ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        shared, whole = (read_export(spark, export.path, NOTES) for export in (flat, broken))
        assert shared.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, shared.collect())) == rows
        assert sorted(map(tuple, whole.collect())) == [*rows, (2000, "two\nlines")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize(
    "line, spans",
    [(b"1,x", False), (b'1,"x ""y"""', False), (b'1,"x', True), (b'x",2', True), (b"", True), (b" \t\x00", True), (b" 1, x", False), (b'1,"caf\xe9"', False), (b'1,"caf\xe9', True), ('1,"é"""'.encode(), False)],
)
def test_lines_that_may_belong_to_a_longer_record(spark, scratch, line, spans):
    with open(f"{scratch}/lines.csv", "wb") as file:
        file.write(b"id,note\n" + line + b"\n7,y\n")
    assert _spans_lines(spark, f"{scratch}/lines.csv") is spans


def test_a_load_is_stored_whole_or_not_at_all(spark, scratch):
    store = f"{scratch}/store"
    good = {"churn": _file(scratch, "a", "id,note\n1,x\n2,\n"), "activity": _file(scratch, "b", "id,note\n7,y\n")}
    counts = missing_values(load_exports(spark, good, store))
    assert {tuple(r) for r in counts.collect()} == {("churn", "id", 2, 0), ("churn", "note", 2, 1), ("activity", "id", 1, 0), ("activity", "note", 1, 0)}
    with pytest.raises(FileNotFoundError, match="activity"):
        load_exports(spark, {"churn": _file(scratch, "c", "id,note\n9,z\n"), "activity": Export(f"{scratch}/none", NOTES)}, store)
    with pytest.raises(Exception):  # text in a column of numbers
        load_exports(spark, {"activity": good["activity"], "churn": _file(scratch, "d", "id,note\nnine,z\n")}, store)
    assert {name: table.count() for name, table in current_tables(spark, store).items()} == {"churn": 2, "activity": 1}
    load_exports(spark, {"churn": good["activity"]}, store)
    assert {name: table.first().id for name, table in current_tables(spark, store).items()} == {"churn": 7}


def test_bound_sources_answer_sql(spark, sf001):
    rows = {r.source: r.rows for r in bind_sources(spark, sf001).collect()}
    assert rows["churn"] == spark.read.parquet(f"{sf001}/cancel_requests.parquet").count()
    assert spark.sql("SELECT count(DISTINCT account_id) FROM accounts").first()[0] > 0 and set(rows) == {"churn", "accounts", "activity"}
