"""Tests for payload decoding and encoding. All payloads, including the corrupted ones, are synthetic."""

import json
import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.awkward_data import generate_edge_case_records
from tests.support import Message, Record, create_df, to_row_multiset
from tillstream.operators import codec
from tillstream.schemas import MESSAGES, RECORDS, TRANSACTION

DEFAULT_TRANSACTION = (None, None, None, 0.0, 0)

VALID_PAYLOADS = {
    '{"txnId":"t","userId":"ann","category":"books","amount":12.5,"eventTime":7}': (
        "t",
        "ann",
        "books",
        12.5,
        7,
    ),
    '{"txnId":"a:b","userId":"}","category":",","amount":1e2,"eventTime":-1.9}': (
        "a:b",
        "}",
        ",",
        100.0,
        -1,
    ),
    "{}": DEFAULT_TRANSACTION,
    '\r\n\t {"txnId":null,"amount":null,"eventTime":null} and more {': DEFAULT_TRANSACTION,
    '{"UserId":"ann","relay":{"userId":"bob","amount":true}}': DEFAULT_TRANSACTION,
    '{"userId":[1],"userId":"last"}': (None, "last", None, 0.0, 0),
    '{"user\\u0049d":"\\u00e9\\n\\""}': (None, 'é\n"', None, 0.0, 0),
    '{"txnId":1.50,"userId":true,"category":-0E+1}': ("1.50", "true", "-0E+1", 0.0, 0),
    '{"txnId":"[1]","userId":"{}","category":"=null"}': ("[1]", "{}", "=null", 0.0, 0),
    '{"amount":"12.5","eventTime":"77.9"}': (None, None, None, 12.5, 77),
    '{"eventTime":1.740787199999e12}': (None, None, None, 0.0, 1_740_787_199_999),
    '{"eventTime":9223372036854775807.9}': (None, None, None, 0.0, 2**63 - 1),
    '{"eventTime":-9223372036854775808}': (None, None, None, 0.0, -(2**63)),
    '{"amount":1e-999,"eventTime":0e999}': DEFAULT_TRANSACTION,
    '{"unparsed":"a field of this name is unknown too"}': DEFAULT_TRANSACTION,
    json.dumps(
        {"memo": '"\\' * 50_000, "items": [{"n": 1}] * 5_000, "userId": "ann"}
    ): (None, "ann", None, 0.0, 0),
}

REJECTED_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        "null",
        '"text"',
        "[{}]",
        "﻿{}",
        "\x0c{}",
        '{"userId":"ann"',
        "{'userId':'ann'}",
        '{userId:"ann"}',
        '{"amount":NaN}',
        '{"amount":01}',
        '{"amount":1.}',
        '{"amount":1,}',
        '{"memo":[1,]}',
        '{"memo":"\\x"}',
        '{"txnId":"t","userId":"a\tb","category":"c","amount":1.0,"eventTime":1}',
    ],
    "bad_field": [
        '{"userId":{"id":1}}',
        '{"category":[]}',
        '{"amount":true}',
        '{"amount":""}',
        '{"amount":" 1"}',
        '{"amount":"NaN"}',
        '{"amount":1e999}',
        '{"eventTime":"1\\n"}',
        '{"eventTime":9223372036854775808}',
        '{"txnId":"t","userId":"u","category":"c","amount":1.0,"eventTime":1e19}',
    ],
}


def _decode_in_spark(spark, payloads: list[str | None]) -> list[tuple | str]:
    """Return the decoded transaction or rejection reason for each payload."""
    messages = create_df(
        spark,
        [Message(n, 0, 0, None, payload) for n, payload in enumerate(payloads)],
        MESSAGES,
    )
    rows = (
        codec.decode(messages)
        .orderBy("msg_id")
        .select("reason", *TRANSACTION.names)
        .collect()
    )
    return [reason or tuple(transaction) for reason, *transaction in rows]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def _decode_in_python(payload: str) -> tuple | str:
    text = payload.lstrip(" \t\r\n")
    if not text:
        return "empty"
    try:
        parsed, _ = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        ).raw_decode(text)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    values = [
        json.dumps(value) if isinstance(value, bool) else value
        for value in map(parsed.get, codec.JSON_FIELDS)
    ]
    if any(isinstance(value, dict | list) for value in values):
        return "bad_field"
    amount, event_time = numbers = [
        "0" if value is None else value for value in values[3:]
    ]
    if not all(
        re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", number)
        for number in numbers
    ):
        return "bad_field"
    if (
        not math.isfinite(float(amount))
        or not -(2**63) - 1 < Decimal(event_time) < 2**63
    ):
        return "bad_field"
    return (*values[:3], float(amount), int(Decimal(event_time)))


def _corrupt_payload(rng: random.Random, payload: str) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(payload) + 1)
        inserted = rng.choice(
            ["", "", *'"\\:,{}[] \n-+.01eE=', "true", "null", '"x":1,', '"amount":"3",']
        )
        payload = (
            payload[:position]
            + inserted
            + payload[position + rng.choice([0, 0, 1, 2]) :]
        )
    return payload


def test_valid_payloads(spark):
    assert _decode_in_spark(spark, list(VALID_PAYLOADS)) == list(
        VALID_PAYLOADS.values()
    )


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS)
def test_rejected_payloads(spark, reason):
    assert _decode_in_spark(spark, REJECTED_PAYLOADS[reason]) == [reason] * len(
        REJECTED_PAYLOADS[reason]
    )


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    rng = random.Random(5)
    originals = [
        payload
        for payload in (*VALID_PAYLOADS, *REJECTED_PAYLOADS["bad_field"])
        if len(payload) < 200
    ]
    payloads = [_corrupt_payload(rng, rng.choice(originals)) for _ in range(20_000)]
    results = zip(
        payloads, _decode_in_spark(spark, payloads), map(_decode_in_python, payloads)
    )
    assert [
        (payload, actual, expected)
        for payload, actual, expected in results
        if actual != expected
    ] == []


def test_missing_user_is_rejected_only_when_required(spark):
    messages = create_df(
        spark,
        [Message(1, 0, 0, "ann", "{}"), Message(2, 0, 0, None, '{"userId":""}')],
        MESSAGES,
    )
    assert codec.get_rejected_messages(codec.decode(messages)).count() == 0
    assert to_row_multiset(
        codec.get_rejected_messages(codec.decode(messages, require_user=True)),
        "msg_id",
        "reason",
    ) == {(1, "no_user"): 1}


def test_encode_decode_round_trip(spark):
    records = create_df(spark, generate_edge_case_records(random.Random(2), 300))
    messages = codec.encode(records).select("record_id", "arrival_ms", "payload")
    assert to_row_multiset(codec.decode(messages), *RECORDS.names) == to_row_multiset(
        records
    )


def test_encode_preserves_nulls_and_uses_minimal_escaping(spark):
    encoded = codec.encode(
        create_df(spark, [Record(1, 0, None, 'é"\\/\n\x01', "}", 0.0004, -1)])
    ).first()
    assert encoded.msg_key == 'é"\\/\n\x01'
    assert (
        encoded.payload
        == r'{"txnId":null,"userId":"é\"\\/\n\u0001","category":"}","amount":4.0E-4,"eventTime":-1}'
    )


@pytest.mark.parametrize("amount", [math.nan, math.inf, None])
def test_encode_raises_on_non_finite_or_null_amount(spark, amount):
    with pytest.raises(PySparkException, match=f"{codec.ENCODE_ERROR}: record 7"):
        codec.encode(create_df(spark, [Record(7, 0, amount=amount)])).collect()
