"""Parsing semi-structured records: JSON lines and packed ``name,age,sex`` fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_space, whole_number

PERSON_JSON_SCHEMA = "id bigint, userInfo string"


def packed_fields(col: Column | str, count: int) -> list[Column]:
    """The first ``count`` comma-separated fields of ``col``, trimmed; missing or empty ones are NULL."""
    parts = F.split(F.col(col) if isinstance(col, str) else col, ",")
    out = []
    for i in range(count):
        piece = strip_space(F.get(parts, i))
        out.append(F.when(piece != "", piece))
    return out


def parse_json_lines(lines: DataFrame, col: str = "record", schema: str = PERSON_JSON_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines into parsed rows (fields of ``schema``) and the lines that are not valid JSON.

    The parser that reads the fields forgives text after the closing brace and
    single quotes, so validity is tested apart: in brackets, a valid line is an
    array with one element.  Valid JSON whose values do not fit the schema is
    kept, with NULL fields.
    """
    fields = [f.split()[0] for f in schema.split(", ")]
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(col), F.lit("]")))
    one_value = F.try_variant_get(wrapped, "$[0]", "variant").isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    tagged = lines.select(F.col(col), F.from_json(F.col(col), schema).alias("_j"), F.coalesce(one_value, F.lit(False)).alias("_valid"))
    good = tagged.where("_valid").select(*[F.col(f"_j.{f}").alias(f) for f in fields])
    bad = tagged.where(~F.col("_valid")).select(col)
    return good, bad


def unpack_people(parsed: DataFrame) -> DataFrame:
    """``userInfo`` packed as ``name,age,sex`` into typed columns; extra fields are ignored."""
    name, age, sex = packed_fields("userInfo", 3)
    return parsed.select(F.col("id"), name.alias("name"), whole_number(age, "int").alias("age"), sex.alias("sex"))
