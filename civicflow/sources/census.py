"""Landed census API responses: validation, flattening and selection.

A response body is a JSON array of arrays whose first array is the header,
e.g. ``[["NAME","GEO_ID",...,"block group"], ["Block Group 1; ...", ...]]``.
Each body is parsed once into a VARIANT; its inferred schema tells whether it
is strictly an array of arrays of strings (or nulls), so validation needs no
Python code. Values stay strings (county codes keep their leading zeros).
Flattening runs on the executors with ``posexplode``; the header of each
payload is looked up by name, so payloads may order their columns freely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variables requested from the American Community Survey: geographic name,
#: geographic id, total population, male population, female population.
ACS_VARIABLES = ["NAME", "GEO_ID", "B01001_001E", "B01001_002E", "B01001_026E"]
#: Geography columns the API appends for block-group requests.
GEOGRAPHY_COLUMNS = ["state", "county", "tract", "block group"]
REQUIRED_COLUMNS = ACS_VARIABLES + GEOGRAPHY_COLUMNS

_STRICT_SHAPES = ("ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>")


def _one_value() -> Column:
    """Whether the body is one JSON value and nothing else. The parser stops
    after the first value, so text behind it shows only when the body is put
    inside an object and an array: one of the two then breaks or gets a
    second element."""
    named = F.expr("try_parse_json(concat('{\"t\":', body, '}'))")
    listed = F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$', 'array<variant>')")
    fields = F.expr("map_keys(try_variant_get(try_parse_json(concat('{\"t\":', body, '}')), '$', 'map<string,variant>'))")
    return F.coalesce(named.isNotNull() & (F.size(fields) == 1) & (F.size(listed) == 1), F.lit(False))


def output_name(name: str) -> str:
    """Column name used downstream ('block group' -> 'block_group')."""
    return name.replace(" ", "_")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``table`` (array<array<string>>, NULL unless the body is strictly an
    array of arrays of strings or nulls), ``header``, ``n_rows`` and
    ``row_widths`` (the length of every array).

    No lambda below refers to the parsed columns, so the optimizer cannot
    inline the parse into per-element evaluation; each body is parsed once
    per row."""
    shape = F.expr("schema_of_variant(try_parse_json(body))")
    table = F.expr("try_variant_get(try_parse_json(body), '$', 'array<array<string>>')")
    strict = _one_value() & shape.isin(*_STRICT_SHAPES) & (F.size(table) >= 1) & ~F.exists(table, lambda r: r.isNull())
    parsed = payloads.withColumn("table", F.when(F.coalesce(strict, F.lit(False)), table))
    return parsed.withColumns(
        {
            "header": F.col("table")[0],
            "n_rows": F.size("table") - 1,
            "row_widths": F.transform("table", lambda r: F.size(r)),
        }
    )


def reject_reason(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """First reason a parsed payload cannot be loaded; NULL when accepted."""
    missing = F.array_except(F.array(*[F.lit(n) for n in required]), F.col("header"))
    widths = F.slice("row_widths", 2, F.greatest(F.size("row_widths") - 1, F.lit(1)))
    width = F.size("header")
    ragged = (F.size("row_widths") > 1) & (
        (F.array_min(widths) != width) | (F.array_max(widths) != width)
    )
    return (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(F.col("table").isNull(), F.lit("not_json"))
        .when(F.size(missing) > 0, F.lit("missing_column"))
        .when(ragged, F.lit("ragged_row"))
    )


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Landed copies of a payload are identical; keep one per payload_id."""
    return payloads.dropDuplicates(["payload_id"])


def validated(payloads: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    return parse_payloads(distinct_payloads(payloads)).withColumn("reason", reject_reason(required))


def accepted_rows(payloads: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per data row of every accepted payload: payload_id, row_pos and
    one string column per requested name, looked up in the payload's own
    header."""
    ok = validated(payloads, columns).filter(F.col("reason").isNull())
    rows = ok.select("payload_id", "header", F.posexplode("table").alias("row_pos", "row")).filter(
        F.col("row_pos") > 0
    )
    return rows.select(
        "payload_id",
        "row_pos",
        *[
            F.element_at("row", F.array_position("header", F.lit(name)).cast("int")).alias(output_name(name))
            for name in columns
        ],
    )


def header_catalog(payloads: DataFrame) -> DataFrame:
    """Distinct header names of the successful responses whose body is an
    array starting with an array of strings: how many payloads carry each
    name and the smallest position it appears at."""
    first = F.expr("try_variant_get(try_parse_json(body), '$[0]', 'array<string>')")
    first_shape = F.expr("schema_of_variant(try_variant_get(try_parse_json(body), '$[0]'))")
    top_shape = F.expr("schema_of_variant(try_parse_json(body))")
    ok = distinct_payloads(payloads).filter(
        (F.col("status_code") == 200)
        & _one_value()
        & top_shape.startswith("ARRAY<")
        & first_shape.isin("ARRAY<STRING>", "ARRAY<VOID>")
    )
    names = ok.select("payload_id", F.posexplode(first).alias("pos", "column_name")).filter(
        F.col("column_name").isNotNull()
    )
    return names.groupBy("column_name").agg(
        F.count_distinct("payload_id").alias("payloads"), F.min("pos").cast("int").alias("first_position")
    )
