"""Versioned cell tables: current state, typed views, merges, deletes and lookups.

Every student name, row key and grade here is made up for the tests."""

from lexgraph.operators import cells

LOG_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, ts bigint, value string, op string, seq bigint"
)


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _put(key, q, ts, value, seq, table="grades_math"):
    return (table, key, "grade", q, ts, value, "put", seq)


def _delete(key, ts, seq, table="grades_math"):
    return (table, key, None, None, ts, None, "delete", seq)


def test_newest_surviving_version(spark):
    log = _log(spark, [
        _put("m1", "math", 10, "70", 1),
        _put("m1", "math", 30, "90", 2),
        _put("m1", "math", 20, "80", 3),          # late: older ts than the row before it
        _put("m1", "math", 30, "91", 4),          # equal ts: the later write wins
        _put("m1", "math", 30, "91", 4),          # exact copy of a log row
        _put("m1", "name", 5, "Ann", 5),
        _put("m2", "math", 10, "50", 6),
        _delete("m2", 15, 7),                     # newer than every cell of m2
        _put("m3", "math", 40, "60", 8),
        _delete("m3", 35, 9),                     # older than the cell it meets
        _put("m4", "math", 40, "60", 10),
        _delete("m4", 40, 11),                    # same version as the put: the put is masked
    ])
    got = sorted((r["row_key"], r["qualifier"], r["ts"], r["value"]) for r in cells.current_cells(log).collect())
    assert got == [("m1", "math", 30, "91"), ("m1", "name", 5, "Ann"), ("m3", "math", 40, "60")]
    ordered = [(r["position"], r["row_key"], r["qualifier"]) for r in cells.scan_cells(log).orderBy("position").collect()]
    assert ordered == [(1, "m1", "math"), (2, "m1", "name"), (3, "m3", "math")]


def test_typed_view_and_grade_parsing(spark):
    log = _log(spark, [
        _put("m1", "math", 1, " 87", 1), _put("m1", "name", 1, "Ann", 2),
        _put("m2", "math", 1, "87.5", 3), _put("m2", "name", 1, "Bo", 4),
        _put("m3", "math", 1, "abs", 5),
        _put("m4", "name", 1, "Di", 6), _put("m4", "note", 1, "late", 7),
        _put("e1", "eng", 1, "120", 8, table="grades_eng"), _put("e1", "name", 1, "Ann", 9, table="grades_eng"),
    ])
    view = {(r["table_name"], r["rowkey"]): (r["grade"], r["name"])
            for r in cells.cells_to_table(cells.current_cells(log)).collect()}
    assert view == {
        ("grades_math", "m1"): (87, "Ann"),
        ("grades_math", "m2"): (None, "Bo"),
        ("grades_math", "m3"): (None, None),
        ("grades_math", "m4"): (None, "Di"),
        ("grades_eng", "e1"): (120, "Ann"),
    }


def test_upsert_keeps_untouched_cells(spark):
    stored = spark.createDataFrame(
        [("t", "r1", "f", "a", 5, 1, "old"), ("t", "r1", "f", "b", 5, 2, "keep"), ("t", "r2", "f", "a", 9, 3, "newer")],
        "table_name string, row_key string, family string, qualifier string, ts bigint, seq bigint, value string",
    )
    changes = spark.createDataFrame(
        [("t", "r1", "f", "a", 5, 10, "tie"), ("t", "r2", "f", "a", 3, 11, "stale"), ("t", "r3", "f", "a", 1, 12, "new"),
         ("t", "r3", "f", "a", 1, 13, "newest")],
        "table_name string, row_key string, family string, qualifier string, ts bigint, seq bigint, value string",
    )
    got = sorted((r["row_key"], r["qualifier"], r["value"]) for r in cells.upsert_cells(stored, changes).collect())
    assert got == [("r1", "a", "tie"), ("r1", "b", "keep"), ("r2", "a", "newer"), ("r3", "a", "newest")]


def test_lookup_and_delete_rows(spark):
    current = spark.createDataFrame(
        [("t", "r1", "f", "a", 1, "x"), ("t", "r1", "f", "b", 1, "y"), ("t", "r2", "f", "a", 1, "z"),
         ("u", "r1", "f", "a", 1, "w")],
        "table_name string, row_key string, family string, qualifier string, ts bigint, value string",
    )
    keys = spark.createDataFrame([("t", "r1"), ("t", "r1"), ("t", "absent")], "table_name string, row_key string")
    looked = sorted((r["table_name"], r["row_key"], r["qualifier"]) for r in cells.lookup_rows(current, keys).collect())
    assert looked == [("t", "r1", "a"), ("t", "r1", "b")]
    kept = sorted((r["table_name"], r["row_key"]) for r in cells.delete_rows(current, keys).collect())
    assert kept == [("t", "r2"), ("u", "r1")]


def test_table_to_cells_drops_nulls(spark):
    df = spark.createDataFrame([("A", 1.5), ("B", None)], "title string, rank double")
    got = sorted(tuple(r) for r in cells.table_to_cells(df, "title", "cf", ["title", "rank"]).collect())
    assert got == [("A", "cf", "rank", "1.5"), ("A", "cf", "title", "A"), ("B", "cf", "title", "B")]


def test_repeated_names_multiply_and_nulls_propagate(spark):
    math = spark.createDataFrame([("r1", 90, "Ann"), ("r2", 80, "Ann"), ("r3", 70, None)], "rowkey string, math int, name string")
    eng = spark.createDataFrame([("k1", 60, "Ann"), ("k2", None, "Ann"), ("k3", 50, None)], "rowkey string, eng int, name string")
    got = sorted(map(tuple, cells.with_average(cells.join_scores(math, eng)).collect()), key=repr)
    assert got == sorted(
        [("Ann", 90, 60, 75.0), ("Ann", 90, None, None), ("Ann", 80, 60, 70.0), ("Ann", 80, None, None)], key=repr
    )
