"""Small input tables that cover edge cases.

All content is synthetic, including the chat messages and the deliberately malformed text.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.sources.schemas import ATTACHMENT_SCHEMA, EVENT_COLUMNS
from tests.builders import make_event

NAN, INF = float("nan"), float("inf")
GIFT = "\N{WRAPPED PRESENT}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# The last two sort differently by code point than in UTF-16.
COMMON_CODES = [
    "a.b",
    "a.b.c",
    "A.b",
    "it's",
    "x, y",
    "a.b ",
    f"z{GIFT}",
    "z\N{FULLWIDTH TILDE}",
]
RARE_CODES = [
    "",
    " ",
    'say "hi"',
    "both ' \"",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
]
BAD_TIMES = [
    "",
    "2025-02-29 10:00:00 UTC",
    "2025-03-10 24:00:00 UTC",
    "2025-03-10 23:59:60 UTC",
    "2025-3-10 10:00:00 UTC",
    "2025-03-10 10:00:00",
    "2025-03-10T10:00:00 UTC",
    "2025-03-10 10:00:00 UTC\n",
    " 2025-03-10 10:00:00 UTC",
    "2025-03-10 10:00:00.5 UTC",
    "2025-03-10 10:00:00 utc",
    "0000-01-01 00:00:00 UTC",
]
EDGE_TIMES = [
    "2024-02-29 06:59:59",
    "2025-03-09 02:30:00",
    "2025-03-09 07:00:00",
    "2025-03-14 23:59:59",
    "2025-03-15 00:00:00",
    "2025-03-15 16:59:59",
    "2025-03-15 17:00:00",
    "1969-12-31 23:30:00",
]
EDGE_PRICES = [-1.0, -0.0, 0.0, 0.125, 49.99, 50.0, 999.99, 1000.0, 5000.0, NAN]


def _generate_session_events(rng: random.Random, sessions: range) -> list[dict]:
    rows = []
    for session_id in sessions:
        start = datetime(2025, 3, 14, 20) + timedelta(minutes=rng.randrange(2000))
        preferred_codes = COMMON_CODES[session_id % 3 * 3 :][:3]
        for _ in range(rng.choice([1, 1, 2, 3, 5, 9])):
            rows.append(
                make_event(
                    f"s{session_id}",
                    rng.choice(
                        ["view"] * 5 + ["cart"] * 2 + ["purchase"] * 2 + ["View", ""]
                    ),
                    start + timedelta(minutes=rng.randrange(4) ** 3),
                    product_id=rng.randrange(12),
                    category_code=rng.choice(preferred_codes * 6 + COMMON_CODES),
                    price=rng.choice([0.1, 0.2, 19.99, 75.0, 240.5]),
                    user_id=rng.choice([0, session_id % 17, session_id % 17]),
                )
            )
    return rows


def shop_events() -> list[dict]:
    rng = random.Random(1)
    rows = _generate_session_events(rng, range(240))
    rows += [
        make_event("holes", "purchase", **{column: None}) for column in EVENT_COLUMNS
    ]
    rows += [
        make_event("bad time", event_time=text, category_code=text[:1])
        for text in BAD_TIMES
    ]
    rows += [make_event(f"at {timestamp}", at=timestamp) for timestamp in EDGE_TIMES]
    for price in EDGE_PRICES:
        rows += [
            make_event("prices", event_type, price=price)
            for event_type in ("view", "purchase")
        ]
    rows += [make_event("prices", price=price) for price in (INF, -INF)]
    for code in RARE_CODES:
        rows += [
            make_event(code, "purchase", category_code=code),
            make_event(code, category_code="a.b"),
        ]
    rows += [
        make_event("same second", event_type) for event_type in ("cart", "purchase")
    ]
    rows += [make_event("crawler", product_id=i, user_id=i % 5) for i in range(200)]
    rows += [make_event("copies", "purchase")] * 300 + rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def event_deliveries() -> list[dict]:
    rng = random.Random(2)
    rows = _generate_session_events(rng, range(220, 280)) + rng.sample(
        shop_events(), 120
    )
    rows += rng.sample(rows, 60)
    rows += [
        make_event("holes"),
        make_event("new zero", price=0.0),
        make_event("new zero", price=-0.0),
    ]
    rows += [
        make_event("late day", at="2025-01-01 00:00:00"),
        make_event(None),
        make_event(event_time="soon"),
    ]
    delivered_rows = [
        {"delivery_date": date(2025, 4, rng.choice([15, 16])), **row} for row in rows
    ]
    duplicate_only_delivery = [
        {"delivery_date": date(2025, 4, 20), **row} for row in rows[:5]
    ]
    return delivered_rows + duplicate_only_delivery


def event_csv_lines() -> list[dict]:
    header = ",".join(EVENT_COLUMNS)

    def make_line(product="1", code="a.b", price="9.50", session="s") -> str:
        return (
            f"2025-03-10 12:00:00 UTC,view,{product},2,{code},acme,{price},3,{session}"
        )

    csv_lines = [
        header,
        "",
        header,
        make_line(),
        make_line(),
        ",,,,,,,,",
        ",,,,,,,",
        " ",
        make_line() + ",",
    ]
    product_ids = ["", '""', '"7"', "-7", "007", " 7", "7.0", "1e3"]
    product_ids += [str(2**63 - 1), str(2**63), "seven"]
    prices = ["", "-3", "3.", ".5", "1e3", "NaN", "Infinity", "9.5 ", "9.5d", '"1,5"']
    codes = ['"a,b"', '"say ""hi"""', '""""', " pad ", 'in"side']
    codes += ["back\\", '"back\\"', '"open', "#"]
    csv_lines += [make_line(product=text) for text in product_ids] + [
        make_line(price=text) for text in prices
    ]
    csv_lines += [
        make_line(code=text) for text in [*codes, '"' + 'long ""text"", ' * 3000 + '"']
    ]
    csv_lines += [
        make_line(session='"open'),
        make_line(session='"open""'),
        make_line(session=GIFT),
    ]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in {
            "a.csv": csv_lines,
            "b.csv": [make_line(), make_line()],
        }.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def shop_orders() -> list[dict]:
    rng = random.Random(3)
    amounts = [None, NAN, INF, -INF, 0.0, -4.0, 0.1, 19.99, 250.0]
    values_by_column = {
        "order_id": [None, 0, 0, 0, *range(150)],
        "customer_id": [None, *[0] * 20, *range(45)],
        "order_date": [
            None,
            "",
            "2025-03-15",
            "2025-03-17",
            "2024-02-29",
            "2025-02-29",
            "2025-3-1",
        ],
        "age": [None, -1, 0, 17, 18, 24, 25, 35, 45, 59, 60, 99, 100],
        "gender": [None, "", "Female", "female", "Male", "Male "],
        "product_category": [None, "", *COMMON_CODES[:5]],
        "unit_price": amounts,
        "quantity": [None, -1, 0, 1, 3, -(2**31)],
        "discount_amount": amounts,
        "total_amount": amounts,
        "payment_method": [None, "", "Card", "card", *COMMON_CODES[-2:]],
        "device_type": [None, "Phone", "Télé"],
        "session_duration_minutes": amounts,
        "pages_viewed": [None, 0, 7],
        "is_returning_customer": [None, False, True],
        "delivery_time_days": [None, 0, 4],
        "customer_rating": [None, 1, 5],
    }
    rows = [
        {
            "row_no": 3 * i - 7,
            **{
                column: rng.choice(values)
                for column, values in values_by_column.items()
            },
        }
        for i in range(500)
    ]
    rows += [
        {**rows[0], "row_no": 9000},
        {"row_no": 9001},
        {"row_no": 9002, "customer_id": 99},
    ]
    rng.shuffle(rows)
    return rows


def saved_baskets() -> list[dict]:
    rng = random.Random(4)
    texts = [
        repr(rng.choices(COMMON_CODES[i % 2 * 2 :][:4], k=i % 5)) for i in range(150)
    ]
    texts += [None, "", "[]", "[ ]", "['a'", "[a]", "['a',]", "['a' 'b']"]
    texts += ["['a'] ", "['a']\n", " ['a']"]
    texts += [
        "[ 'a' ,'b' ]",
        "['']",
        "['a], [b', \"', '\"]",
        "['a\\'b']",
        "['a'] + ['b']",
        "[1]",
    ]
    texts += [repr([f"code {i}" for i in range(3000)])]
    return [
        {"user_session": f"old{i}", "items_text": text} for i, text in enumerate(texts)
    ]


def segment_model() -> list[dict]:
    centroids = {
        2: [-0.5] * 7,
        3: [0.5, 0.5, 0.3, -0.4, 0.6, -0.3, 0.4],
        5: [0.5, 0.5, 0.3, -0.4, 0.6, -0.3, 0.4],
        8: [0.9, 0.7, 0.1, 1.3, 0.2, 0.4, 0.6],
        13: [1.1, 0.8, 0.2, 2.1, 0.3, 4.2, 0.7],
        21: [60.0, 90.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        2**40: [-1e3] * 7,
    }
    means = [3.1, 2.3, 0.6, 0.6, 9.0, 41.0, 1.7]
    scales = [3.3, 2.1, 0.9, 0.9, 11.0, 97.0, 0.9]
    scaler_params = list(zip(means, scales))
    return [
        dict(
            cluster_id=cluster_id,
            feature=feature,
            feature_mean=mean,
            feature_scale=scale,
            centre=coordinate,
        )
        for cluster_id, centroid in centroids.items()
        for feature, (mean, scale), coordinate in zip(
            CLUSTERING_FEATURES, scaler_params, centroid
        )
    ][::-1]


def _make_dst_timestamp(minutes: int, microseconds: int = 0) -> datetime:
    """Return a UTC timestamp on the night daylight saving time starts in California."""
    start = datetime(2025, 3, 9, 2, tzinfo=UTC)
    return start + timedelta(minutes=minutes, microseconds=microseconds)


def _generate_messages(rng: random.Random, most: int = 4) -> list | None:
    def make_message() -> dict:
        return {
            "role": rng.choice(["user", "assistant"] * 4 + ["system", "User", None]),
            "content": rng.choice(
                ["Why?", "So.", "Hm", "Ok", " ", "", None, GIFT * 8001]
            ),
            "reasoning": rng.choice([None, "", "r" * 8001]),
            "created_at": rng.choice([None, "noon"]),
            "model": rng.choice([None, "helper-quick"]),
            "is_error": rng.choice([None, False, False, False, True]),
        }

    messages = [
        rng.choice([make_message()] * 9 + [None]) for _ in range(rng.randrange(most))
    ]
    return rng.choice([messages] * 4 + [None])


def _generate_attachments(
    rng: random.Random, texts: list[str], most: int = 3
) -> list | None:
    def make_attachment() -> dict:
        fields = {
            name: rng.choice([None, "", *texts]) for name in ATTACHMENT_SCHEMA.names
        }
        return {**fields, "supplemented": rng.choice([None, False, True])}

    attachments = [
        rng.choice([make_attachment()] * 5 + [{}, None])
        for _ in range(rng.randrange(most))
    ]
    return rng.choice([attachments] * 4 + [None])


def chat_files() -> list[dict]:
    rng = random.Random(5)
    bodies = [
        json.dumps(
            {
                "id": rng.choice(
                    [f"c{i}", "c0.json", "a.json.json", "no good", "x\n", "", None]
                ),
                "created_at": rng.choice(["early", "", None]),
                "updated_at": rng.choice(["late", "", None]),
                "model": rng.choice(["helper-quick", "", None]),
                "selected_results": _generate_attachments(rng, [" ", "a.csv"]),
                "messages": _generate_messages(rng),
            },
            indent=rng.choice([None, 2]),
            ensure_ascii=rng.random() < 0.5,
        )
        for i in range(25)
    ]
    user_message = {"role": "user", "content": "Why?"}
    type_mismatch_records = [
        {},
        {
            "id": 7,
            "created_at": 5,
            "updated_at": {"a": 1},
            "model": ["m"],
            "extra": 1e300,
        },
        {"messages": "none", "selected_results": {"name": "n"}, "model": "m"},
        {
            "messages": json.dumps([user_message]),
            "selected_results": ["a.csv", [], 3, {"name": 4}],
        },
        {
            "messages": [
                json.dumps(user_message),
                [user_message],
                {"role": "user", "content": 5},
                user_message,
            ]
        },
        {
            "messages": [{**user_message, "is_error": "yes", "reasoning": 1}],
            "values": [],
            "unparsed": "x",
        },
    ]
    bodies += [json.dumps(record) for record in type_mismatch_records]
    bodies += [
        '{"id": "one", "id": "two", "messages": [{"role": "x", "role": "user", "content": "?"}]}',
        '{"id": "a", "id": "b", "messages": "oops"}',
        '{"x":{"k":1,"k":2},"selected_results":"no","messages":[{"role":"user","content":"q"}]}',
        '{"id": {"k": 1, "k": 2}, "model": "m", "model": null, "messages": [1, {"role": []}]}',
        '{"\\u0069d": "escaped", "model": "{\\"a\\": \\"\\\\", "end": true, "created_at": 1e999}',
    ]
    bodies += [
        " {}\n",
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"id": "cut',
        "{} {}",
        "{},{}",
        "{} x",
        "{}]}",
    ]
    bodies += ["{'id': 'single'}", '{"id": "a",}', '{"id": "raw\ttab"}']
    bodies += [
        '{"model": NaN}',
        '{"a": 01}',
        '{},{"end":true}]}',
        '{"x": [1 2]}',
        '{"x": "\\q"}',
    ]
    file_names = [f"c{i}.json" for i in range(len(bodies))]
    edge_case_names = [".hidden.json", "c1.JSON", "c1.json.bak"]
    edge_case_names += ["c1 (copy).json", "twice.json.json", ".json"]
    return [
        {
            "file_name": file_name,
            "modified_at": _make_dst_timestamp(rng.randrange(12) * 50, 999_999),
            "body": body,
        }
        for file_name, body in zip(
            file_names + edge_case_names, bodies + ["{}"] * len(edge_case_names)
        )
    ]


def chat_saves() -> list[dict]:
    rng = random.Random(6)
    chat_ids = [f"c{i}" for i in range(15, 60)] + ["hot", "c1.json"] * 10
    chat_ids += [
        None,
        "",
        ".json",
        "c2\n",
        " c2",
        "../c2",
        "c2.JSON",
        "twice.json.json",
        "草稿",
    ] * 2
    return [
        {
            "save_id": save_id,
            "received_at": _make_dst_timestamp(
                rng.randrange(8) * 70, rng.choice([0, 120])
            ),
            "id": rng.choice(chat_ids),
            "history_id": rng.choice([None, "", "c3", "bad id"]),
            "created_at": rng.choice([None, "", f"sent {save_id}"]),
            "model": rng.choice([None, "", f"model {save_id}"]),
            "selected_results": _generate_attachments(rng, [" ", "a.csv", "b.md"]),
            "messages": _generate_messages(rng),
        }
        for save_id in range(160)
    ]


def attached_files() -> list[dict]:
    bodies = {
        "long.md": GIFT * 12001,
        "full.TXT": "x" * 12000,
        "most.log": "y" * 11999,
        "short.js": "let a = 1;",
        "empty.txt": "",
        "blob.dat": "bytes",
        "md": "no ending",
        "empty.csv": "",
        "blank.csv": "\n",
        "header.CSV": "a,b",
        "ragged.csv": 'a,b\r\n\r\n1\n1,2,3,\n,\n" x ", y \n"",back\\\n\n',
        "quoted.csv": (
            'a,"b,c"\n"two\nlines","say ""hi"""\n"cr\r\nlf",in"side,"and"after\n"open,\nend'
        ),
        "tabs.tsv": 'a,b\tc\n"x\ty"\t\n',
        "many.csv": "n\n" + "".join(f'"{i}\n"\n' for i in range(40)),
        "wide.csv": ",".join(['"a ""b"""'] * 5000) + "\n" + "z" * 30000,
    }
    return [{"file_path": path, "body": body} for path, body in bodies.items()]


def chat_requests() -> list[dict]:
    rng = random.Random(7)
    paths = [row["file_path"] for row in attached_files()]
    paths += ["long.md", "most.log"] * 9 + ["gone.md"]
    questions = ["Why?", "How so?", f"{WIDE_SPACE}\t a b\xa0\n", "\N{ZERO WIDTH SPACE}"]
    questions += [" \n", "", None]
    rows = [
        {
            "request_id": request_id,
            "question": rng.choice(questions),
            "model": rng.choice(
                [None, "", "helper-large", "helper-quick", "Helper-quick"]
            ),
            "selected_results": _generate_attachments(rng, paths, most=18),
            "conversation_history": _generate_messages(rng, most=90),
        }
        for request_id in range(40)
    ]
    paths_at_context_limit = ["full.TXT"] * 4 + ["empty.txt", "long.md", "empty.txt"]
    attachments = [{"path": path} for path in paths_at_context_limit]
    return [
        *rows,
        {"request_id": 99, "question": "All?", "selected_results": attachments},
    ]
