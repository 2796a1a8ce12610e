"""JSON records whose fields may change at the source: nothing that arrives is lost.

A field that is not declared, or comes with another type than declared, goes into the map column ``kept``,
as it came. Query one by its name, for example ``kept['attempt']``. New fields need no change here.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Declared fields: the type that they arrive with, and the one that they are stored with.
DECLARED = {
    "id": ("number", "long"),
    "name": ("text", "string"),
    "value": ("number", "double"),
    "created_at": ("text", "timestamp"),
}


#: Types of a variant's schema by their first word; all others are numbers.
TYPES = {"STRING": "text", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "list", "OBJECT": "object"}


def field_type(value: Column) -> Column:
    """'text', 'number', 'boolean', 'list', 'object' or 'null' for a variant value."""
    types = F.create_map(*[F.lit(word) for pair in TYPES.items() for word in pair])
    # The schema is named once only: it takes far longer to find than the type's name.
    return F.coalesce(types[F.substring_index(F.schema_of_variant(value), "<", 1)], F.lit("number"))


def load_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Split a column of JSON texts into the declared columns and ``kept``; other columns stay.

    A value that has the declared type but can't be stored with it (a time that is none, a fraction as an
    id) is kept too. Texts that are no JSON object are kept whole in ``unreadable``.
    """
    parsed = F.try_variant_get(F.try_parse_json(F.col(record)), "$", "map<string,variant>")
    given = records.withColumn("_fields", parsed)
    taken = {}
    for name, (arrives, stored) in DECLARED.items():
        field = F.col("_fields")[name]
        # A text is cast as a column, which is faster than a cast inside each variant.
        value = F.try_variant_get(field, "$", "string").try_cast(stored) if arrives == "text" else F.try_variant_get(field, "$", stored)
        if stored == "long":
            value = F.when(F.try_variant_get(field, "$", "double") == value, value)
        taken[name] = F.when(field_type(field) == arrives, value)
    columns = given.select("*", *[value.alias(f"_{name}") for name, value in taken.items()])
    # Plain comparisons, as a list of the stored fields would be made anew for every field of every record.
    kept = F.map_filter("_fields", lambda field, _: ~reduce(or_, [(field == name) & F.col(f"_{name}").isNotNull() for name in DECLARED]))
    others = [c for c in records.columns if c != record]
    return columns.select(
        *others, *[F.col(f"_{name}").alias(name) for name in DECLARED], kept.alias("kept"),
        F.when(F.col("_fields").isNull(), F.col(record)).alias("unreadable"))


def kept_fields(loaded: DataFrame, *keys: str) -> DataFrame:
    """Records and distinct values of each kept field and type, for each value of the key columns."""
    fields = loaded.select(*keys, F.explode("kept").alias("field", "value"))
    typed = fields.select(*keys, "field", field_type(F.col("value")).alias("type"), F.to_json("value").alias("value"))
    return typed.groupBy(*keys, "field", "type").agg(
        F.count("*").alias("rows"), F.count_distinct("value").alias("distinct_values"))
