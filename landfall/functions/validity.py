"""Row validity against a source's column order and schema.

A delivered line is valid when it has exactly as many fields as the source's
``column_order``, no REQUIRED field is null (an empty string is not null),
every non-null TIMESTAMP field is an accepted instant, and every other
non-null field reads as a value of its type.

Records carry their fields as ``fields: array<string>`` in file order and
their true number of fields as ``field_count``. The
per-source rules come from the spec table as data (``n_cols``,
``required_pos``, ``ts_pos``, ``value_types``), so one expression validates rows of many
sources in a single pass.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.timestamps import parse_instant


def bind_field(fields: str | Column, pos) -> Column:
    """Field at 1-based position ``pos``, or null when the line is shorter."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    p = pos if isinstance(pos, Column) else F.lit(pos)
    return F.when(p <= F.size(arr), F.element_at(arr, p))


#: SQL types that fields can have besides text and instants.
VALUE_TYPES = ("bigint", "double", "boolean", "date", "decimal(38,9)")
#: The text that each type accepts. Casts alone also take padding, type suffixes, hexadecimal numbers and the like.
VALUE_PATTERNS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$",
    "boolean": r"^(?i:true|false)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    # Up to nine decimal places count; zeros after them change nothing.
    "decimal(38,9)": r"^[+-]?([0-9]+(\.[0-9]{0,9}0*)?|\.[0-9]{1,9}0*)$",
}


def read_value(raw: Column, sql_type: str) -> Column:
    """A field's text as a value of its type, or null when the type can't hold it.

    Numbers keep their value: a FLOAT beyond the greatest finite number and a
    NUMERIC with more than nine decimal places are not accepted, rather than
    loaded as infinity or rounded; nor is a FLOAT too small to differ from
    zero. A FLOAT is the nearest binary number.
    """
    if sql_type == "string":
        return raw
    if sql_type == "timestamp":
        return parse_instant(raw)
    value = raw.try_cast(sql_type)
    fits = raw.rlike(VALUE_PATTERNS[sql_type])
    if sql_type == "double":
        fits &= raw.endswith("Infinity") | (F.abs(value) != float("inf"))
        fits &= (value != 0) | ~raw.rlike("^[^eE]*[1-9]")
    return F.when(fits, value)


def values_ok(fields="fields", value_types="value_types") -> Column:
    arr = F.col(fields)

    def fits(entry: Column) -> Column:
        raw = bind_field(arr, entry["key"])
        of_type = [(entry["value"] == t) & read_value(raw, t).isNotNull() for t in VALUE_TYPES]
        return reduce(or_, of_type, raw.isNull())

    # Most sources have text and instants only; their rows skip the map.
    return (F.size(value_types) == 0) | F.forall(F.map_entries(F.col(value_types)), fits)


def field_count_ok(field_count="field_count", n_cols="n_cols") -> Column:
    return F.col(field_count) == F.col(n_cols)


def required_ok(fields="fields", required_pos="required_pos") -> Column:
    arr = F.col(fields)
    return F.forall(F.col(required_pos), lambda p: bind_field(arr, p).isNotNull())


def timestamps_ok(fields="fields", ts_pos="ts_pos") -> Column:
    arr = F.col(fields)
    return F.forall(
        F.col(ts_pos),
        lambda p: bind_field(arr, p).isNull() | parse_instant(bind_field(arr, p)).isNotNull(),
    )


def record_valid(fields="fields") -> Column:
    """Validity of a record joined to its source's spec row."""
    return field_count_ok() & required_ok(fields) & timestamps_ok(fields) & values_ok(fields)


def layout_valid(n_cols: int, required_pos: list[int], ts_pos: list[int], value_types: dict[int, str],
                 fields="fields", field_count="field_count") -> Column:
    """The same rule for one layout known when the plan is built.

    The positions are unrolled into plain column expressions instead of
    lambdas over rule arrays, so the check compiles with the rest of the
    stage rather than being interpreted row by row.
    """
    cond = F.col(field_count) == F.lit(n_cols)
    for p in required_pos:
        cond = cond & bind_field(fields, p).isNotNull()
    for p, sql_type in {**dict.fromkeys(ts_pos, "timestamp"), **value_types}.items():
        v = bind_field(fields, p)
        cond = cond & (v.isNull() | read_value(v, sql_type).isNotNull())
    return cond


def invalid_reasons(columns: list[tuple[str, bool, str]], fields="fields", field_count="field_count") -> Column:
    """Sorted codes of everything that makes a line invalid; empty for a valid one.

    ``columns`` gives each field's name, whether it is REQUIRED and its SQL
    type, in file order. The codes are ``field_count``, ``null_<name>`` and
    ``bad_<name>``.
    """
    codes = [F.when(F.col(field_count) != len(columns), F.lit("field_count"))]
    for position, (name, required, sql_type) in enumerate(columns, 1):
        raw = bind_field(fields, position)
        if required:
            codes.append(F.when(raw.isNull(), F.lit(f"null_{name}")))
        codes.append(F.when(raw.isNotNull() & read_value(raw, sql_type).isNull(), F.lit(f"bad_{name}")))
    return F.array_sort(F.array_compact(F.array(*codes)))
