"""Encode and decode transactions as JSON messages.

A payload is *valid* if, after any leading whitespace, it starts with a complete, strict JSON object whose five fields
can be parsed. Trailing text and unknown fields are ignored, field names are case-sensitive, and duplicate keys
resolve to the last value.

* ``txnId``, ``userId``, ``category``: a string, or a number or boolean kept verbatim; null or missing becomes null.
* ``amount``, ``eventTime``: a number or numeric string; null or missing defaults to 0. The amount must be finite;
  the time is truncated toward zero and must fit in 64 bits.

Any other payload is rejected as ``empty``, ``malformed`` or ``bad_field``.
"""

from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    lit,
    map_keys,
    raise_error,
    regexp_replace,
    rtrim,
    substr,
    to_json,
    when,
)

from tillstream.functions.columns import named_struct, with_pushdown_barrier
from tillstream.functions.lines import format_double
from tillstream.functions.numbers import (
    parse_finite_double,
    is_finite,
    parse_truncated_long,
)
from tillstream.rules import VALUE_LIMITS
from tillstream.schemas import QUARANTINE, TRANSACTION

# Mapping from JSON field names to column names, in serialization order.
TEXT_FIELDS = {"txnId": "txn_id", "userId": "user_id", "category": "category"}
NUMBER_FIELDS = {"amount": "amount", "eventTime": "event_time"}
JSON_FIELDS = (*TEXT_FIELDS, *NUMBER_FIELDS)

# Error messages for parsing and serialization failures.
PARSE_ERROR_PREFIX = "Failed to parse Transaction from: "
ENCODE_ERROR = "Failed to serialize to JSON"

_SPACE = r"[ \t\r\n]*"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
# The JVM regex engine matches an explicit character list faster than a range.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_PLAIN_STRING = rf'"[^"\\{_CONTROL_CHARS}]*+"'

# Fast path: typical encoder output can skip the JSON parser, which is three times as expensive.
_COMPACT_PAYLOAD = (
    rf'\A\{{"txnId":{_PLAIN_STRING},"userId":{_PLAIN_STRING},"category":{_PLAIN_STRING},'
    rf'"amount":{_NUMBER},"eventTime":{_NUMBER}\}}\z'
)

# With a string schema, from_json turns the number 1.50 into "1.5" and cannot distinguish the array [1] from the string
# "[1]". To avoid this, first rewrite every scalar member as a string with a marker prefix. Each match resumes where
# the previous one ended and skips whole strings, so string contents and JSON validity are unchanged.
_SCALAR_MARKER = "="
_SCALAR_MEMBER = (
    rf'(?s)\G((?:[^":]+|"{_STRING_BODY}"|:(?!{_SPACE}["0-9tf-]))*+:{_SPACE})'
    rf'(?:"({_STRING_BODY})"|({_NUMBER}|true|false))'
)
_MARKED_MEMBER_REPLACEMENT = f'$1"{_SCALAR_MARKER}$2$3"'

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def _extract_compact_fields(payload: Column) -> Column:
    """Extract raw fields from a compact payload, locating strings by quotes and numbers by colons from the end."""
    substring_index = F.substring_index
    return named_struct(
        txnId=substring_index(substring_index(payload, '"', 4), '"', -1),
        userId=substring_index(substring_index(payload, '"', 8), '"', -1),
        category=substring_index(substring_index(payload, '"', 12), '"', -1),
        amount=substring_index(substring_index(payload, ":", -2), ",", 1),
        eventTime=substring_index(substring_index(payload, ":", -1), "}", 1),
        defect=lit(None).cast("string"),
    )


def _parse_marked_members(payload: Column) -> Column:
    """Parse the five members with marker-prefixed scalars. Return null unless the payload starts like a JSON object."""
    schema = ", ".join(f"{name} string" for name in (*JSON_FIELDS, "unparsed"))
    members = from_json(
        regexp_replace(payload, _SCALAR_MEMBER, _MARKED_MEMBER_REPLACEMENT),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    return when(payload.rlike(rf"\A{_SPACE}\{{"), members)


def _extract_parsed_fields(payload: Column, members: Column) -> Column:
    """Extract raw fields and any rejection reason from a JSON-parsed payload."""
    reason = when(payload.isNull() | payload.rlike(rf"\A{_SPACE}\z"), "empty")
    reason = reason.when(
        members.isNull() | members["unparsed"].isNotNull(), "malformed"
    )
    for name in TEXT_FIELDS:
        reason = reason.when(~members[name].startswith(_SCALAR_MARKER), "bad_field")
    for name in NUMBER_FIELDS:
        reason = reason.when(
            ~members[name].rlike(rf"\A{_SCALAR_MARKER}{_NUMBER}\z"), "bad_field"
        )
    return named_struct(
        **{name: substr(members[name], lit(2)) for name in JSON_FIELDS}, defect=reason
    )


@lru_cache(maxsize=1)
def _build_decode_columns(context: SparkContext) -> dict[str, Column]:
    """Build intermediate columns in dependency order. Cached per SparkContext because they are slow to build."""
    payload = col("payload")
    is_compact = col("_compact")
    members = col("_members")
    fields = col("_fields")
    return {
        "_compact": payload.rlike(_COMPACT_PAYLOAD),
        "_members": when(~is_compact, _parse_marked_members(payload)),
        "_fields": when(is_compact, _extract_compact_fields(payload)).otherwise(
            _extract_parsed_fields(payload, members)
        ),
        "_amount": parse_finite_double(coalesce(fields["amount"], lit("0"))),
        "_event_time": parse_truncated_long(coalesce(fields["eventTime"], lit("0"))),
    }


def decode(
    messages: DataFrame, require_user: bool = False, computes_with: Sequence[str] = ()
) -> DataFrame:
    """Add the decoded transaction columns and a rejection ``reason``, which is null for valid messages.

    ``amount_defaulted`` and ``time_defaulted`` distinguish a missing value from an explicit zero. With
    ``require_user``, an otherwise valid message without a user is rejected as ``no_user``. Both streaming and batch
    jobs list the columns they use in arithmetic in ``computes_with``; values that could overflow are rejected as
    ``out_of_range``.
    """
    parsed = messages
    for name, expr in _build_decode_columns(messages.sparkSession.sparkContext).items():
        parsed = parsed.withColumn(name, expr)
    fields = col("_fields")
    amount = col("_amount")
    event_time = col("_event_time")
    validation_error = when(amount.isNull() | event_time.isNull(), "bad_field")
    if require_user:
        validation_error = validation_error.when(fields["userId"].isNull(), "no_user")
    decoded = named_struct(
        **{column: fields[name] for name, column in TEXT_FIELDS.items()},
        amount=amount,
        event_time=event_time,
        amount_defaulted=fields["amount"].isNull(),
        time_defaulted=fields["eventTime"].isNull(),
        reason=coalesce(fields["defect"], validation_error),
    )
    return reduce(
        _reject_out_of_range,
        computes_with,
        parsed.select(*messages.columns, with_pushdown_barrier(decoded)),
    )


def _reject_out_of_range(decoded: DataFrame, column: str) -> DataFrame:
    """Reject out-of-range values and set them to null, since rejected rows may be aggregated before quarantine."""
    in_range = col(column).between(-VALUE_LIMITS[column], VALUE_LIMITS[column])
    reason = coalesce("reason", when(~in_range, "out_of_range"))
    return decoded.withColumns({"reason": reason, column: when(in_range, col(column))})


def get_valid_records(decoded: DataFrame) -> DataFrame:
    """Return valid messages as records, using the message ID as ``record_id``."""
    valid = decoded.filter(col("reason").isNull())
    return valid.select(
        col("msg_id").alias("record_id"),
        "partition_id",
        "arrival_ms",
        *TRANSACTION.names,
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payload and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(*QUARANTINE.names)


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Keep raw payloads only for rejected messages. Use before caching or storing decoded rows."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    ).drop("msg_key")


def format_parse_error(payload: Column) -> Column:
    return concat(lit(PARSE_ERROR_PREFIX), coalesce(payload, lit("null")))


def may_have_unknown_fields(payload: Column) -> Column:
    """Return a cheap prefilter that excludes most messages before parsing."""
    return ~payload.rlike(_COMPACT_PAYLOAD)


def extract_unknown_fields(payload: Column) -> Column:
    """Return the distinct top-level field names in a valid payload that the decoder ignores."""
    field_names = map_keys(
        from_json(payload, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    return array_except(field_names, lit(list(JSON_FIELDS)))


def encode(records: DataFrame) -> DataFrame:
    """Add ``msg_key`` and a JSON ``payload`` to each record. The job fails on numbers that JSON cannot represent."""
    amount = col("amount")
    event_time = col("event_time")
    text_fields_json = to_json(
        named_struct(**TEXT_FIELDS), {"ignoreNullFields": "false"}
    )
    payload = concat(
        rtrim(text_fields_json, lit("}")),
        lit(',"amount":'),
        format_double(amount),
        lit(',"eventTime":'),
        event_time.cast("string"),
        lit("}"),
    )
    encode_error = raise_error(format_string(f"{ENCODE_ERROR}: record %s", "record_id"))
    validated_payload = when(
        is_finite(amount) & event_time.isNotNull(), payload
    ).otherwise(encode_error)
    return records.withColumns(
        {"msg_key": col("user_id"), "payload": validated_payload}
    )
