"""Formatting and parsing of the jobs' log lines, driven by a shared set of templates."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    regexp_replace,
    when,
)

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.rules import INACTIVITY_TIMEOUT_MS
from tillstream.schemas import COLUMN_TYPES

# Templates by line kind. Placeholders are column names, except timeout_s, the inactivity timeout in whole seconds.
LINE_TEMPLATES = {
    "transaction": "user={user_id} category={category} amount={amount} eventTime={event_time}",
    "summary": "window[{window_start} - {window_end}] category={category} count={txn_count} total={total}",
    "running": "user={user_id} runningCount={txn_count} runningTotal={total}",
    "firing": "window[{window_start} - {window_end}] category={category} count={txn_count}",
    "late": "LATE user={user_id} category={category} amount={amount} eventTime={event_time}",
    "activity": "activity user={user_id} amount={amount}",
    "alert": "ALERT inactive user={user_id} (no transactions for {timeout_s}s)",
    "display": (
        "Transaction{{txnId='{txn_id}', userId='{user_id}', category='{category}', "
        "amount={amount}, eventTime={event_time}}}"
    ),
}

# Line kinds written to each text sink.
SINK_KINDS = {
    "ingest": ("transaction",),
    "windows": ("summary",),
    "totals": ("running",),
    "ontime": ("firing",),
    "late": ("late",),
    "activity": ("activity", "alert"),
}

FIELD_TYPES = {
    name: data_type.simpleString() for name, data_type in COLUMN_TYPES.items()
}

_TYPE_PATTERNS = {
    "string": ".*?",
    "bigint": "-?[0-9]++",
    "double": r"-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?+",
}


def format_double(value: ColumnOrName) -> Column:
    """Format a double with the fewest digits that round-trip: ``5.0``, ``12.34``, ``4.0E-4``, ``1.25E7``.

    Spark's string cast does this, but before Java 19 it emits an extra digit for some very small or very large
    values. For those, use the 16-digit form if it is shorter and still round-trips.
    """
    value = as_column(value)
    text = value.cast("string")
    scientific = regexp_replace(
        format_string("%.15E", value), r"(\.[0-9]+?)0*E\+?(-?)0?", "$1E$2"
    )
    return (
        when(F.abs(value).between(1e-3, 1e15), text)
        .when(
            (length(scientific) < length(text))
            & (scientific.try_cast("double") == value),
            scientific,
        )
        .otherwise(text)
    )


def _parts(kind: str, timeout_ms: int) -> list[tuple[str, str | None]]:
    """Parse a line template into (literal text, field name or None) pairs."""
    template = LINE_TEMPLATES[kind].replace("{timeout_s}", str(timeout_ms // 1000))
    return [(literal, field) for literal, field, _, _ in Formatter().parse(template)]


def format_line(
    kind: str, timeout_ms: int = INACTIVITY_TIMEOUT_MS, **overrides: ColumnOrName
) -> Column:
    """Format a row as a line of the given kind. Fields use the same-named column unless set in ``overrides``."""
    parts = []
    for literal, field in _parts(kind, timeout_ms):
        parts.append(lit(literal))
        if field:
            value = as_column(overrides.get(field, field))
            formatted = (
                format_double(value)
                if FIELD_TYPES[field] == "double"
                else value.cast("string")
            )
            parts.append(coalesce(formatted, lit("null")))
    return concat(*parts)


def line_fields(kind: str) -> list[str]:
    """Return the field names for a line kind, in template order."""
    return [field for _, field in _parts(kind, INACTIVITY_TIMEOUT_MS) if field]


def line_pattern(kind: str, timeout_ms: int = INACTIVITY_TIMEOUT_MS) -> str:
    """Build a Java regex matching a full line, with one capture group per field. String fields are non-greedy."""
    body = "".join(
        re.escape(literal)
        + (f"({_TYPE_PATTERNS[FIELD_TYPES[field]]})" if field else "")
        for literal, field in _parts(kind, timeout_ms)
    )
    return rf"(?s)\A{body}\z"
