"""The raw feed: JSON lines as delivered, parsed with a declared schema.

``feed_lines`` holds ``arrival_seq, received_at, line``. Parsing keeps the
original line untouched (re-serialising would drop null fields and change
escapes) and adds the typed message as a struct column ``msg``.

A line that isn't one whole JSON value has no message. Values of an unexpected
JSON type (an id written as text) are null and flagged in
``msg._corrupt_record``; the parser never stops on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import wire_timestamp
from feedlens.schemas import CORRUPT_COLUMN, MESSAGE_DDL

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

# Verdicts of the validity test, in the order they are checked.
UNPARSABLE = "unparsable"
NO_ID = "no_id"
MISSING_FIELD = "missing_field"
# Fields that must be JSON numbers unless they are absent or null.
NUMBER_FIELDS = ("id", "retweet_count", "favorite_count", "user.id")


def parse_feed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed message ``msg`` to every line; lines are never dropped.

    The parse runs inside a generator (one element per line) so that it is
    evaluated once: a filter on ``msg`` cannot be pushed below a generator,
    whereas a plain projection would be inlined into the filter and parse
    every line twice.
    """
    # from_json fills the fields read before a cut, and the parsers ignore what follows a value. Only a line
    # that is one whole value can stand both as an array's element and as an object's field.
    line = F.col(line_col)
    whole = (F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
             & F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull())
    parsed = F.when(whole, F.from_json(F.col(line_col), MESSAGE_DDL, _JSON_OPTIONS))
    return lines.select("*", F.explode(F.array(parsed)).alias("msg"))


def has_id() -> Column:
    """The line is a JSON object with an integer id (a status or a fragment of one)."""
    return F.col("msg.id").isNotNull()


def _misread() -> Column:
    """The line is no object, or has a value other than a number where ``NUMBER_FIELDS`` asks for one.

    Other fields of an unexpected type are null in ``msg`` and don't count against the line.
    """
    record = F.col(f"msg.{CORRUPT_COLUMN}")
    wrong = ~record.rlike(r"^\s*\{")
    for name in NUMBER_FIELDS:
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(record), f"$.{name}", "variant"))
        wrong = wrong | ~F.coalesce(kind, F.lit("VOID")).rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)")
    return record.isNotNull() & wrong


def reject_reason() -> Column:
    """First failing test of a parsed line, or null for a complete status."""
    m = "msg"
    required = [f"{m}.id_str", f"{m}.text", f"{m}.source", f"{m}.created_at",
                f"{m}.user", f"{m}.user.id", f"{m}.user.screen_name"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    missing = missing | wire_timestamp(F.col(f"{m}.created_at")).isNull()
    return (F.when(F.col("msg").isNull() | _misread(), F.lit(UNPARSABLE))
            .when(F.col(f"{m}.id").isNull(), F.lit(NO_ID))
            .when(missing, F.lit(MISSING_FIELD)))

