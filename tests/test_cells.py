import duckdb

from saleslake.operators import cells as C
from saleslake.plans import cells as jobs
from saleslake.sources.tables import read_table

SCHEMA = "row_key string, family string, qualifier string, value string, version bigint"


def test_partial_upsert_keeps_other_cells(spark):
    stored = spark.createDataFrame([("k", "colFmly", "cd", "010", 1), ("k", "colFmly", "nm", "old", 1)], SCHEMA)
    puts = spark.createDataFrame([("k", "colFmly", "nm", "new", 2)], SCHEMA)
    once = C.upsert_cells(stored, puts)
    keys = spark.createDataFrame([("k",), ("unknown",)], "city_code string")
    maps = {r.city_code: r.cells for r in C.row_maps(once, keys).collect()}
    assert maps == {"k": {"cd": "010", "nm": "new"}, "unknown": {}}
    twice = C.upsert_cells(once, puts)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_equal_versions_prefer_writes_then_greater_value(spark):
    stored = spark.createDataFrame([("k", "f", "q", "stored", 5)], SCHEMA)
    puts = spark.createDataFrame([("k", "f", "q", "a", 5), ("k", "f", "q", "b", 5)], SCHEMA)
    assert C.upsert_cells(stored, puts).collect()[0].value == "b"


def test_scan_order_is_bytewise(spark):
    cells = spark.createDataFrame([("172", "f", "q", "x", 1), ("0417", "f", "q", "y", 1), ("0417", "f", "Q", "z", 1),
                                   ("0417", "f", "q", "old", 0)], SCHEMA)
    rows = C.scan_cells(cells).orderBy("pos").collect()
    assert [(r.pos, r.row_key, r.qualifier, r.value) for r in rows] == [
        (1, "0417", "Q", "z"), (2, "0417", "q", "y"), (3, "172", "q", "x")]


def test_cells_match_reference(spark, small):
    cells = read_table(spark, small, "city_cells")
    path = f"{small}/city_cells.parquet"
    expected = duckdb.sql(f"""
        SELECT row_key, family, qualifier, arg_max(value, version), max(version) FROM '{path}'
        GROUP BY ALL ORDER BY row_key, family, qualifier""").fetchall()
    got = [(r.row_key, r.family, r.qualifier, r.value, r.version) for r in C.scan_cells(cells).orderBy("pos").collect()]
    assert got == [tuple(e) for e in expected]
    versions = duckdb.sql(f"""
        SELECT row_key, family, qualifier, count(DISTINCT version) FROM '{path}' GROUP BY ALL""").fetchall()
    ranked = C.cell_versions(cells, 2).groupBy("row_key", "family", "qualifier").count().collect()
    assert {(r[0], r[1], r[2]): r[3] for r in ranked} == {(v[0], v[1], v[2]): min(v[3], 2) for v in versions}


def test_put_lines(spark):
    dim = spark.createDataFrame([("010", "北京市")], "city_code string, city_name string")
    lines = sorted(r.line for r in C.put_lines(dim).collect())
    assert lines == ["put 'city','010','colFmly:city_cd','010'", "put 'city','010','colFmly:city_nm','北京市'"]


def test_compaction_keeps_newest_versions(spark):
    rows = spark.createDataFrame([("k", "cf", "sumAmount", "10.00", 1), ("k", "cf", "sumAmount", "30.00", 4),
                                  ("j", "cf", "sumAmount", "5.00", 2)], SCHEMA)
    compact = C.compact_versions(rows, list(C.CELL), ["value"])
    assert sorted((r.row_key, r.value, r.version) for r in compact.collect()) == [("j", "5.00", 2), ("k", "30.00", 4)]


def test_ensure_table_creates_once(spark, tmp_path):
    name = "city_cells_catalog_test"
    assert not C.table_exists(spark, name)
    C.ensure_table(spark, name, str(tmp_path / "cells"))
    C.ensure_table(spark, name, str(tmp_path / "cells"))
    assert C.table_exists(spark, name)
    assert [f.name for f in spark.table(name).schema] == list(C.CELL_COLUMNS)


def test_ensured_tables_are_reported(spark, small):
    rows = jobs.ensure_table(spark, small, ["city", "sale_statistic", "city"]).collect()
    stored = read_table(spark, small, "city_cells").count()
    assert sorted(map(tuple, rows)) == [("city", False, stored), ("sale_statistic", True, 0)]


def test_ensuring_again_changes_nothing(spark, tmp_path):
    spark.sql(f"CREATE DATABASE ensured LOCATION '{tmp_path / 'store'}'")
    assert [r.created for r in C.ensure_tables(spark, ["ensured.a", "ensured.b"]).collect()] == [True, True]
    spark.createDataFrame([("k", "f", "q", "v", 1)] * 2, SCHEMA).write.insertInto("ensured.a")
    assert sorted(map(tuple, C.ensure_tables(spark, ["ensured.a", "ensured.b"]).collect())) == [
        ("ensured.a", False, 2), ("ensured.b", False, 0)]
