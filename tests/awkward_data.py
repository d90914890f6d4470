"""Generators for small tables dominated by edge cases. All data, including the corrupted text, is synthetic.

Timestamps fall on and around the relevant boundaries and on both sides of zero, many arrival times tie, and ids are
not in arrival order. Keys are skewed: one user, one category and one transaction id each cover about a third of rows.
"""

import json
import random

from tests.support import Message, Record

EDGE_CASE_TEXTS = [
    None,
    "",
    "null",
    " ann",
    "Ann",
    "zoë",
    "zoë",
    "a\tb",
    "a\nb\r",
    'say "hi"\\',
    "[guest]",
    "x category=y",
    "\U0001f6d2",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    0.0004,
    -0.0004,
    1.0,
    2.5,
    -12.34,
    19.99,
    7.0816,
    9999999.99,
    10000000.0,
    12500000.25,
]

_ARRIVAL_GAPS_MS = [0] * 12 + [
    1,
    1,
    499,
    500,
    1000,
    1000,
    2500,
    2500,
    4999,
    5000,
    9999,
    10000,
    29999,
    30000,
    30001,
]
_DELAYS_MS = [0] * 8 + [
    1,
    4999,
    5000,
    5001,
    9999,
    10000,
    10001,
    12000,
    15000,
    20000,
    20000,
    45000,
    700000,
]

INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    '[{"userId":"ann"}]',
    '{"userId":"ann"',
    "{'userId':'ann'}",
    '{"userId":"ann","amount":NaN}',
    '{"userId":"ann",}',
    '{"userId":{"id":"ann"},"eventTime":99999999}',
    '{"userId":"ann","amount":true,"eventTime":99999999}',
    '{"userId":"ann","eventTime":"noon"}',
    '{"userId":"ann","eventTime":9223372036854775808}',
]


def generate_edge_case_records(rng: random.Random, count: int) -> list[Record]:
    records = []
    arrival_ms = -rng.randrange(20, 60) * 10_000
    for record_id in rng.sample(range(-count, 5 * count), count):
        arrival_ms += rng.choice(_ARRIVAL_GAPS_MS)
        if rng.random() < 0.2:
            arrival_ms += -arrival_ms % 2500
        if records and rng.random() < 0.15:
            duplicate = rng.choice(records[-rng.choice([3, count]) :])._replace(
                record_id=record_id, arrival_ms=arrival_ms
            )
            records.append(
                duplicate._replace(amount=rng.choice([duplicate.amount, 3.0]))
            )
            continue
        event_time = arrival_ms - rng.choice(_DELAYS_MS)
        if rng.random() < 0.03:
            event_time = rng.choice(
                [arrival_ms + 40_000, min(arrival_ms, 0), min(arrival_ms, -1)]
            )
        user, category = (
            rng.choice(
                [hot_key, rng.choice(EDGE_CASE_TEXTS), rng.choice(EDGE_CASE_TEXTS)]
            )
            for hot_key in ("ann", "books")
        )
        txn_id = rng.choice(
            ["0000", "0000", None, "", f"t{record_id}", f"T{record_id}"]
        )
        records.append(
            Record(
                record_id,
                arrival_ms,
                txn_id,
                user,
                category,
                rng.choice(EDGE_CASE_AMOUNTS),
                event_time,
            )
        )
    rng.shuffle(records)
    return records


def _generate_payload(rng: random.Random, record: Record) -> str | None:
    fields = dict(
        zip(("txnId", "userId", "category", "amount", "eventTime"), record[2:])
    )
    variant = rng.randrange(12)
    if variant == 0:
        return rng.choice(INVALID_PAYLOADS)
    if variant == 1:
        return " " + json.dumps(dict(reversed(fields.items())), indent=2) + " #again"
    if variant == 2:
        fields |= {"amount": str(record.amount), "eventTime": f"{record.event_time}.75"}
    elif variant == 3:
        del fields[rng.choice(["txnId", "userId", "category", "amount"])]
    elif variant == 4:
        fields[rng.choice(["memo", "UserId", "AMOUNT", "é"])] = rng.choice(
            [None, 1, {"userId": "relay"}, ["}"]]
        )
    elif variant == 5 and record.arrival_ms > 0:
        fields["eventTime"] = None
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def generate_edge_case_messages(rng: random.Random, count: int) -> list[Message]:
    messages = []
    for record in generate_edge_case_records(rng, count):
        partition = rng.choice([0, 0, 0, 1, 2, 7])
        key = rng.choice([record.user_id, "ann"])
        messages.append(
            Message(
                record.record_id,
                partition,
                record.arrival_ms,
                key,
                _generate_payload(rng, record),
            )
        )
    return [
        *messages,
        Message(9 * count, 9, 0, None, "{}"),
        Message(9 * count + 1, 10, 0, None, None),
    ]


def _generate_line(rng: random.Random, sink: str) -> str:
    user, category = (
        rng.choice(["ann", rng.choice(EDGE_CASE_TEXTS[1:])]).replace("\n", "")
        for _ in range(2)
    )
    amount = rng.choice(["5.0", "-12.34", "4.0E-4", "1.25E7"] * 4 + ["5", "1.0e3"])
    count = rng.choice([1, 2, 3, 4] * 6 + [2**63 - 1, 2**63])
    window_start = rng.randrange(-2, 3) * 10_000
    transaction_line = f"user={user} category={category} amount={amount} eventTime={window_start + rng.choice([-1, 0, 9999])}"
    window_line = f"window[{window_start} - {window_start + 10_000}] category={category} count={count}"
    line_by_sink = {
        "ingest": transaction_line,
        "late": f"LATE {transaction_line}",
        "ontime": window_line,
        "windows": f"{window_line} total={amount}",
        "totals": f"user={user} runningCount={count} runningTotal={amount}",
        "activity": rng.choice(
            [
                f"activity user={user} amount={amount}",
                f"ALERT inactive user={user} (no transactions for 30s)",
            ]
        ),
    }
    line = line_by_sink[sink]
    return rng.choice(
        [line] * 20
        + ["", line[:-3], f"{line} ", f"{line}\r", line.upper(), transaction_line]
    )


def generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id, sink in enumerate(
        ["ingest", "windows", "totals", "totals", "activity", "ontime", "ontime"]
    ):
        for part_index in range(12):
            target_sink = "late" if sink == "ontime" and part_index % 2 else sink
            file_name = rng.choice(["", "", "", "."]) + f"part-{part_index}"
            file_metadata = (
                run_id,
                target_sink,
                f"2025-01-0{rng.randint(1, 2)}--00",
                file_name,
                rng.randrange(3),
            )
            lines = [
                (*file_metadata, line_no, _generate_line(rng, target_sink))
                for line_no in range(1, rng.randrange(2, 14))
            ]
            rows += lines * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1, count: int = 600) -> dict[str, list]:
    rng = random.Random(seed)
    users = ["ann", "dormant", *EDGE_CASE_TEXTS[1:]]
    return {
        "txn_records": generate_edge_case_records(rng, count),
        "txn_messages": generate_edge_case_messages(rng, count),
        # Savepoint 12 has totals but no offsets, so 9 is the latest restorable savepoint.
        "saved_totals": [
            (savepoint, user, rng.randint(1, 2), rng.choice([10.0, 20.0048]))
            for savepoint in (3, 4, 9, 12)
            for user in users
            if rng.random() < 0.8
        ],
        "saved_offsets": [
            (
                savepoint,
                partition,
                rng.randrange(-count, 3 * count),
                rng.randrange(500_000),
            )
            for savepoint in (3, 9)
            for partition in (0, 1, 2, 5)
        ],
        "sink_lines": generate_edge_case_lines(rng),
    }
