import json

from batchwise.sources.records import kept_fields, load_records

# Records made up for this test; several are faulty on purpose.
RECORDS = [
    {"id": 1, "name": "tea", "value": 2.5, "created_at": "2024-03-01 10:00:00", "colour": "red"},
    {"id": "2", "name": 7, "value": "much", "created_at": "soon"},
    {"id": 1.5, "colour": 3, "sizes": [1, 2], "box": {"w": 1}, "fresh": True, "name": None},
    {},
]


def test_fields_that_do_not_fit_are_kept_as_they_came(spark):
    texts = [json.dumps(record) for record in RECORDS] + ["{broken", "[1]", None]
    loaded = load_records(spark.createDataFrame([("t", text) for text in texts], "table_name string, record string")).checkpoint()
    rows = loaded.selectExpr("id", "name", "value", "CAST(created_at AS string) AS created_at", "to_json(kept) AS kept", "unreadable").collect()
    assert tuple(rows[0])[:4] == (1, "tea", 2.5, "2024-03-01 10:00:00")
    kept = [json.loads(row["kept"]) if row["kept"] else None for row in rows]
    assert kept[:4] == [{"colour": "red"}, RECORDS[1], RECORDS[2], {}]
    assert [row["unreadable"] for row in rows[4:]] == ["{broken", "[1]", None]
    assert loaded.where("CAST(kept['colour'] AS string) = 'red'").count() == 1
    found = {(row["field"], row["type"]): (row["rows"], row["distinct_values"]) for row in kept_fields(loaded, "table_name").collect()}
    assert found[("colour", "text")] == found[("colour", "number")] == (1, 1)
    assert found[("id", "text")] == found[("id", "number")] == found[("name", "number")] == (1, 1)


def test_odd_values_have_one_type_and_are_stored_or_kept(spark):
    # Values made up for this test: texts that look like numbers, long numbers, and times that are none.
    fields = {"id": ["1.0", "1e400", "9223372036854775808", '"5"'], "created_at": ['"2024-03-01T10:00:00Z"', '"2024-02-30"', "20240301", "[]"]}
    texts = [(f'{{"{name}": {value}}}',) for name, values in fields.items() for value in values]
    loaded = load_records(spark.createDataFrame(texts, "record string"))
    rows = loaded.selectExpr("id", "CAST(created_at AS string) AS created_at", "size(kept) AS kept").collect()
    assert [row["id"] for row in rows] == [1] + 7 * [None]
    assert [row["created_at"] for row in rows] == 4 * [None] + ["2024-03-01 10:00:00"] + 3 * [None]
    assert [row["kept"] for row in rows] == [0, 1, 1, 1, 0, 1, 1, 1]
    found = {(row["field"], row["type"]): row["rows"] for row in kept_fields(loaded).collect()}
    assert found == {("id", "number"): 2, ("id", "text"): 1, ("created_at", "text"): 1, ("created_at", "number"): 1, ("created_at", "list"): 1}
