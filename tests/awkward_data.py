"""Small test datasets with a high proportion of edge cases. All rows are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

START_TIME = datetime(2025, 3, 8, 22, 30)

# Case, whitespace and Unicode normalization variants, null-like strings, and a pair that sorts
# differently by code point than in UTF-16.
TEXTS = ["a", "A", "a ", " a", "", " ", "null", "\\N", "é", "é", "～", "\U0001f6a6"]
NAMES = ["busy"] * 8 + [
    "ann",
    "Ann",
    "ann ",
    "",
    "o'hara",
    'say "hi"',
    "山田",
    "~",
    None,
]
SEXES = ["female", "male", "M", "", None]

# Deliberately malformed JSON, and objects with missing or incorrectly typed fields.
INVALID_JSON_OBJECTS = [
    "",
    " \n",
    "null",
    "[]",
    "7",
    '"x"',
    '{"id": "cut',
    "{} x",
    "{}{}",
    "{'id': 1}",
]
EDGE_CASE_ACTIONS = [
    "{}",
    ' {"id": "pad", "name": "ann", "action": "view", "ts": 1741473000000}\n',
    '{"id": 7, "name": true, "action": "order", "amount": "12", "ts": "1741473000000"}',
    '{"id": "frac", "name": "ann", "action": "order", "amount": 1.5, "ts": 1741473000000}',
    '{"id": "wide", "name": "ann", "action": "view", "amount": 9223372036854775808, "ts": 1}',
    '{"id": "first", "name": "ann", "action": "view", "ts": -62135596800000}',
    '{"id": "last", "name": "ann", "action": "view", "ts": 253402300799999}',
    '{"id": "near-last", "name": "ann", "action": "view", "ts": 253402300000000}',
    '{"id": "beyond", "name": "ann", "action": "view", "ts": 253402300800000}',
    '{"id": "nested", "more": {"name": "inner", "ts": 5}, "Action": "view", "amount": null}',
    '{"id": "br}ace", "name": "\\u00e9\\n", "action": "view", "amount": [1], "ts": -1}',
]
EDGE_CASE_USERS = [
    "{}",
    '{\n  "name": "multi",\n  "sex": "female",\n  "age": "007"\n}\n',
    '{"name": "cased", "Age": "30", "tags": ["x"], "home": {"age": 3}, "ok": true, "w": 1.5}',
    '{"name": 12, "sex": false, "age": 41}',
]


def socket_lines(rng: random.Random) -> list[tuple]:
    lines = [
        *TEXTS,
        None,
        'two\twords "quoted"',
        "no break  again again",
        *["PING"] * 8,
    ]
    events = [
        (
            rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 2**40]),
            rng.randrange(9_000_000),
            rng.choice(lines),
        )
        for _ in range(400)
    ]
    # Rows on batch boundaries, a gap of exactly five minutes, and a gap just over five minutes.
    events += [(4, millis, "edge") for millis in (0, 9_999, 10_000, 310_000, 610_001)]
    # Bursts: with too little history, with just enough, around an hour boundary, and of null lines.
    for second, line in (
        (290, "x"),
        (300, "y"),
        (1790, "z"),
        (1800, "z"),
        (4000, None),
    ):
        events += [(5, second * 1000 + offset_ms, line) for offset_ms in range(12)]
    events += [(5, 5_390_000, "w")] * 70 + [(5, 5_410_000, "w")] * 11
    rows = []
    for line_no, (conn_id, millis, line) in enumerate(events):
        received_at = START_TIME + timedelta(milliseconds=millis)
        delay = timedelta(
            microseconds=rng.choice([1, 10**7, 2 * 10**7, -(10**6), 4 * 10**9])
        )
        sent_at = None if rng.random() < 0.1 else received_at - delay
        rows.append(
            (conn_id, line_no, millis // 3_000_000 * 5, received_at, sent_at, line)
        )
    return rows + rng.sample(rows, 30)


def text_files(rng: random.Random) -> list[tuple]:
    words = [*TEXTS, "the", "the", "the", "end.", "no break", "wide　space", "x" * 5000]
    separators = [" ", " ", "\t", "\n", "\r\n", "\r", "\v", "\f", "\n\n", " ", "\x85"]
    bodies = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(30))
        )
        for _ in range(25)
    ]
    bodies += [None, "", "\n", " \t", "alone", "same same", "a\r\r\nb", bodies[0]]
    directories = ["", "notes/", "notes/deep/", "résumés/"]
    return [
        (
            f"{rng.choice(directories)}{index}.txt",
            START_TIME + timedelta(days=index % 3),
            body,
        )
        for index, body in enumerate(bodies)
    ]


def _generate_user_document(rng: random.Random) -> str:
    ages = ["28", "28", "28", 41, "0", "1000", " 5", "-1", "n/a", "٣", "7\n", 2.5, None]
    fields = {
        "name": rng.choice(NAMES),
        "sex": rng.choice(SEXES),
        "age": rng.choice(ages),
    }
    return json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )


def user_files(rng: random.Random) -> list[tuple]:
    bodies = [
        *(_generate_user_document(rng) for _ in range(80)),
        *EDGE_CASE_USERS,
        *INVALID_JSON_OBJECTS,
        None,
    ]
    return [
        (f"profiles/{index}.json", START_TIME + timedelta(hours=rng.randrange(4)), body)
        for index, body in enumerate(bodies)
    ]


def topic_records(rng: random.Random) -> list[tuple]:
    def generate_timestamp() -> datetime:
        return START_TIME + timedelta(minutes=rng.randrange(0, 300, 5))

    messages = [
        ("actions", generate_timestamp(), None, value)
        for value in EDGE_CASE_ACTIONS + INVALID_JSON_OBJECTS
    ]
    messages += [
        ("actions", START_TIME, "k", value) for value in (None, b'{"id": "\xff"}')
    ]
    for _ in range(220):
        log_time = generate_timestamp()
        action_id = rng.choice([None, "hot", f"id-{rng.randrange(90)}", ""])
        event_time = log_time - timedelta(minutes=rng.choice([0, 0, 30, 200]))
        fields = {
            "id": action_id,
            "name": rng.choice(NAMES),
            "action": rng.choice(
                ["order", "order", "view", "Order", "order ", "", None]
            ),
            "amount": rng.choice([None, 5, -3, 2**40]),
            "ts": (event_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            + rng.randrange(2),
            "device": rng.choice([None, "web", ""]),
        }
        messages.append(("actions", log_time, fields["name"], json.dumps(fields)))
        if rng.random() < 0.5:
            ack_delay = timedelta(
                microseconds=rng.choice([-1, 0, 1999, 300 * 10**6, 300 * 10**6 + 1])
            )
            messages.append(
                (
                    "acks",
                    log_time + ack_delay,
                    action_id,
                    rng.choice(["ok", None, b"\xc3"]),
                )
            )
    for _ in range(120):
        value = rng.choice(
            [
                _generate_user_document(rng),
                EDGE_CASE_USERS[1],
                None,
                rng.choice(INVALID_JSON_OBJECTS),
            ]
        )
        messages.append(
            ("users", generate_timestamp(), rng.choice([*NAMES, b"\xff"]), value)
        )

    rng.shuffle(messages)
    rows, offsets = [], {}
    for topic, log_time, *key_and_value in messages:
        topic_partition = (topic, rng.choice([0, 0, 1, 2]))
        offsets[topic_partition] = offsets.get(
            topic_partition, topic_partition[1] * 2**32 - 1
        ) + rng.choice([1, 1, 1, 2, 64])
        serialized = [
            part.encode() if isinstance(part, str) else part for part in key_and_value
        ]
        rows.append(
            (*topic_partition, offsets[topic_partition], log_time, 0, *serialized)
        )
    return rows + rng.choices(rows, k=120)


def offset_commits(_: random.Random) -> list[tuple]:
    one_hour_later = START_TIME + timedelta(hours=1)
    return [
        ("stream_sql", "actions", 0, 1500, START_TIME),
        ("stream_sql", "actions", 0, 700, one_hour_later),
        ("stream_sql", "actions", 0, 650, one_hour_later),
        ("stream_sql", "actions", 1, 2**33, one_hour_later),
        ("stream_sql", "actions", 9, 5, one_hour_later),
        ("audit", "actions", 2, 2**33 + 300, START_TIME),
        ("audit", "users", 0, 0, START_TIME),
        ("audit", "users", 0, 0, START_TIME),
        ("audit", "gone", 0, 3, START_TIME),
    ]


def db_users(rng: random.Random) -> list[tuple]:
    user_ids = [-(2**63), -5, *range(60), 2**33, 2**63 - 1]
    # A long merge chain, a chain into a cycle, a self-reference, and a dangling reference.
    merged_into = {
        **{n: n + 1 for n in range(20)},
        30: 31,
        31: 32,
        32: 31,
        33: 33,
        34: 35,
        35: 999,
    }
    return [
        (
            user_id,
            rng.choice(NAMES[:-1]),
            rng.choice(SEXES),
            rng.choice([None, Decimal(0), Decimal(35), Decimal(999)]),
            merged_into.get(user_id),
            rng.choice(["N", "N", "Y", "y"]),
            rng.choice([None, "", "two\r\nlines ", "\U0001f6a6" * 20_000]),
            START_TIME + timedelta(hours=rng.choice([-50, 4, 4, 30]), microseconds=1),
        )
        for user_id in user_ids
    ]


def stored_users(rng: random.Random) -> list[tuple]:
    watermark = START_TIME + timedelta(hours=4, microseconds=1)
    rows = [
        (
            user_id,
            name,
            sex,
            None if age is None else int(age),
            min(updated_at, watermark),
        )
        for user_id, name, sex, age, *_, updated_at in rng.sample(
            rows_of("db_users"), 45
        )
    ]
    rows += [
        (rng.randrange(70), rng.choice(NAMES[:-1]), rng.choice(SEXES), age, watermark)
        for age in rng.choices([None, -3, 9, 10], k=20)
    ]
    return rows + rows[:3]


def stored_actions(rng: random.Random) -> list[tuple]:
    partition_dates = [
        None,
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2025, 3, 7),
        date(2025, 3, 8),
    ]
    rows = [
        (
            rng.choice([None, "hot", f"id-{rng.randrange(200)}"]),
            rng.choice(NAMES),
            rng.choice(["order", "order", "Order", "order ", "", None, "new\nline"]),
            rng.choice([None, 7, -7, 2**55 + 1]),
            rng.choice(
                [None, START_TIME + timedelta(hours=4, microseconds=rng.randrange(3))]
            ),
            rng.choice(partition_dates),
        )
        for _ in range(150)
    ]
    only_row_in_partition = (
        "hot",
        "ann",
        "view",
        1,
        datetime(1, 1, 1),
        date(2025, 1, 1),
    )
    return [*rows, *rows[:10], only_row_in_partition, (None,) * 6]


def user_dump_lines(rng: random.Random) -> list[tuple]:
    fields = [
        "ann",
        "",
        "\\N",
        "\\\\N",
        "+7",
        "-0",
        " 7",
        "2147483647",
        "2147483648",
        "1.0",
        '"q',
    ]
    directories = [
        "dt=2025-03-10",
        "dt=2025-02-30",
        "dt=2025-3-1",
        "dt=x/dt=2025-03-11",
        "old_dt=1",
    ]
    return [
        (
            f"dump/{directory}/part",
            line_no,
            "\x01".join(rng.choices(fields, k=rng.randrange(6))),
        )
        for directory in directories
        for line_no in range(25)
    ]


def documents(rng: random.Random) -> list[tuple]:
    texts = [body for *_, body in text_files(rng)] + ["ÉCOLE école TITLE title"]
    return [(doc_id, text, "en", "test", 0) for doc_id, text in enumerate(texts)]


_DATASET_BUILDERS = (
    socket_lines,
    text_files,
    user_files,
    topic_records,
    offset_commits,
    db_users,
    stored_users,
    stored_actions,
    user_dump_lines,
    documents,
)


def rows_of(dataset: str) -> list[tuple]:
    """Generate and shuffle a dataset's rows deterministically, using its name as the seed."""
    rng = random.Random(dataset)
    rows = next(
        builder for builder in _DATASET_BUILDERS if builder.__name__ == dataset
    )(rng)
    rng.shuffle(rows)
    return rows
