"""Small test tables sampled from edge-case values for each column.

All names, addresses, license plates and malformed messages are synthetic.
"""

import json
import random

from tallyhouse.schemas import TABLE_SCHEMAS
from tests.helpers import make_arrow_table

LARGE_ID = 2**62 + 1
USER_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, LARGE_ID]
PRODUCT_IDS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, LARGE_ID]
ORDER_IDS = [-2, *range(60)]
ORDER_LINE_IDS = [-5, *range(200), 2**53 + 1]

NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    " ",
    "Ёж  Б",
    'a,b;"c"',
    "～",
    "😀",
    "😀" * 255,
    "я" * 256,
]
PRICES = [
    "12.50",
    " 7 ",
    "+3.1",
    "-0.01",
    "0",
    "99999.99",
    "12,50",
    "$5",
    "1e3",
    ".5",
    "5.",
    "",
]
PRICES += ["123456789", "1.234", "7\n", "\t7", "٣", "NaN", None]
AMOUNTS = ["0.00", "0.01", "0.03", "-4.99", "10.00", "33.33", "1000.00", "99999999.99"]
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00.000999",
    "2023-12-31 23:59:59.999999",
]
TIMESTAMPS += [
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00.120",
    "1969-12-31 23:59:59.999900",
]
DATE_STRINGS = [
    "2024-09-03",
    "2024-9-3",
    "2024-09-03",
    "2023-9-30",
    "2024-02-29",
    "2023-02-29",
    "",
    None,
]
DATE_STRINGS += [
    " 2024-09-03",
    "2024-09-03\n",
    "2024-09-03 10:00:00",
    "03.09.2024",
    "2024-13-01",
    "2024",
]
TEXTS = [
    "Да да ДА, go, go gone",
    "20 20 a_ a_ b b1",
    "x\tX\n x y",
    'a; "b"\\ \r\nc',
    "",
    None,
]
TEXTS += [" so  so ", "été Été the theme", "é é ok ok", "no 😀 😀 no no", "#1", "\\N"]
CITIES = [
    "Омск",
    "омск",
    "Омск ",
    "Tula, Old",
    "Twice",
    "Split",
    "Unlisted",
    "No district",
    None,
]
PUBLICATION_DATES = ["Sunday, March 7, 2004", "MONDAY, march 07, 2004"]
PUBLICATION_DATES += ["Friday, 7.3.68", "Friday, 07.03.69"]
PUBLICATION_DATES += [
    "Friday, 29.02.00",
    "friday, 7 MAY 1965",
    "Friday, 31 April 2001",
    "Fri, 7 May 1965",
]
PUBLICATION_DATES += [
    "Friday, Mar 7, 2004",
    "Friday, 07.03.2004",
    "Friday, 7 May 1965\n",
    "",
    None,
]
DELIVERY_NOTES = [
    "А123ВС07",
    "А123ВС007",
    "А123ВС07\n",
    "xА123ВС7777 В001ОР77",
    "A123BC77",
    "а123вс77",
]
DELIVERY_NOTES += ["А123ВС7", "Б123ВС77 К456МН50", " А123ВС07", "", None]
CATEGORY_PATHS = [
    ["a"],
    ["a", "a"],
    ["a", "b", "c"],
    ["a/b"],
    ["a b"],
    [""],
    ["😀"],
    ["～", ""],
    [],
]
CATEGORY_PATHS += [["b", None], None]

LOOKUPS = [
    (1, "location", "North", None, None),
    (2, "location", None, None, None),
    (3, "segment", "Regular", 3, None),
    (4, "segment", "Staff", 150, None),
    (5, "segment", "New", None, None),
    (6, "contact", "Mail", 9, None),
    (7, "contact", "Phone, text", None, None),
    (8, "contact", None, None, None),
    (9, "city", "Омск", None, None),
    (10, "city", "Омск", None, "Far  East"),
    (11, "city", "Tula, Old", None, "West"),
    (12, "city", "Twice", None, "West"),
    (13, "city", "Twice", None, "West"),
    (14, "city", "Split", None, "West"),
    (15, "city", "Split", None, "Far  East"),
    (16, "city", None, None, "West"),
    (17, "city", "No district", None, None),
    (18, "location", "Unlisted", None, "West"),
]
# Covers a 12-level chain, a cycle with a child node, a self-reference and a missing parent.
CATEGORY_PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 12)},
    20: 21,
    21: 22,
    22: 20,
    23: 22,
    24: 24,
}
CATEGORY_PARENTS |= {25: 99, 26: 25}


def generate_edge_case_tables(seed=0):
    """Generate every input table as an Arrow table, keyed by table name."""
    rng = random.Random(seed)
    raw_sales_schema = TABLE_SCHEMAS["device_sales"].replace(
        "purchase_date date", "purchase_date string"
    )
    schemas = TABLE_SCHEMAS | {"device_sales": raw_sales_schema}

    def generate_rows(keys, *value_pools):
        return [(key, *map(rng.choice, value_pools)) for key in keys]

    def nullable(values):
        return [*values, None]

    lookup_ids = nullable(range(1, 10))
    contacts = [[6, 7], [7, None, 7, 6], [8], [1, 99], [None], [], None]
    loyalty_tiers = ["Gold", "Gold", "Silver", "None", "gold", "", None]
    statuses = ["Pending", "Cancelled", "Shipped", "Shipped ", 'a"\\\tЯ', "", None]
    product_groups = ["Apparel", "Devices", "Garden", "garden", "", None]
    ratings = [1, 2, 5, 10, None]
    line_keys = [
        "1",
        "1.0",
        " 2.00 ",
        "3.5",
        "-5.0",
        "4.",
        "007",
        "1e1",
        "x",
        "",
        "9" * 30,
        None,
    ]
    line_keys += [
        f"{2**53 + 1}.0",
        f"{2**53}.0",
        *(f"{line}.0" for line in range(10, 60)),
    ]
    feedback_types = ["product"] * 3 + ["service", "Product"]
    feedback = generate_rows(
        range(150), feedback_types, line_keys, nullable(USER_IDS), ratings, TEXTS
    )
    customer_ids = [1, 1, 1, *USER_IDS[:8], 77, None]
    offers = [
        name + suffix
        for name in [*NAMES, "New", "Newer"]
        for suffix in ("", "|", "|x|y")
    ]
    rows_by_table = {
        "shop_users": generate_rows(
            USER_IDS,
            *(NAMES, NAMES, ["a@example.com", "A@example.com", "b@example.com", ""]),
            *(
                ["1" * 20] * 5 + ["1" * 21, None],
                nullable(TIMESTAMPS),
                loyalty_tiers,
                lookup_ids,
                lookup_ids,
            ),
            *(contacts, nullable(NAMES), nullable(NAMES)),
        ),
        "product_categories": [
            (key, rng.choice(NAMES), parent_id)
            for key, parent_id in CATEGORY_PARENTS.items()
        ],
        "shop_products": generate_rows(
            PRODUCT_IDS,
            *(
                NAMES,
                TEXTS,
                [11, 5, 20, 23, 24, 26, 99, None],
                AMOUNTS,
                [0, 5],
                nullable(TIMESTAMPS),
            ),
            *(product_groups, PRICES[:8] + [None]),
        ),
        "shop_orders": generate_rows(
            ORDER_IDS,
            customer_ids,
            nullable(TIMESTAMPS),
            AMOUNTS,
            statuses,
            nullable(TIMESTAMPS),
        ),
        "order_details": generate_rows(
            ORDER_LINE_IDS,
            *(
                [0] * 30 + [*ORDER_IDS[:50], 999, None],
                [*PRODUCT_IDS, 77, None],
                [-2, 0, 1, 2, 40_000],
            ),
            *(AMOUNTS, AMOUNTS),
        ),
        "customer_feedback": feedback + feedback[:20] + feedback[:3],
        "lookup_lists": LOOKUPS,
        "device_sales": generate_rows(
            range(-2, 300),
            *(
                [1, 1, 2, 3, LARGE_ID, None],
                [18, 80, None],
                ["Male", "", None],
                ["Yes", None],
                product_groups,
            ),
            *(
                nullable(NAMES),
                ratings,
                statuses,
                ["Cash", "cash", "cash ", "СБП", "сбп", "", None],
            ),
            *(
                nullable(AMOUNTS),
                nullable(AMOUNTS),
                [1, -1, None],
                DATE_STRINGS,
                ["Express", "", None],
            ),
            *(["a", "a,", " A , ", "a,a", ",", "\ta", "", None], nullable(AMOUNTS)),
        ),
        "city_weather": generate_rows(
            rng.choices(CITIES, k=200),
            ["2020-02-29", None],
            ["0.5", "0.7", "-0.1", "-8.5", "999.9", None],
            ["0.0", "-0.2", "999.9", None],
        ),
        "topic_messages": [
            (key, topic, arrived_at, _generate_payload(rng))
            for key, topic, arrived_at in generate_rows(
                range(500), ["activity", "transactions", "other"], TIMESTAMPS
            )
        ],
        "account_operations": generate_rows(
            range(400),
            [1] * 20 + [-1, LARGE_ID, *range(2, 40)],
            TIMESTAMPS,
            [
                "open",
                "deposit",
                "deposit",
                "withdraw",
                "withdraw",
                "withdraw",
                "Deposit",
                None,
            ],
            nullable(AMOUNTS),
        ),
        "catalog_feed": generate_rows(
            range(-1, 250),
            CATEGORY_PATHS,
            nullable(offers),
            *(
                PRICES,
                [0, 7, -1, 2**31 - 1, None],
                PUBLICATION_DATES,
                DATE_STRINGS,
                DATE_STRINGS,
                DELIVERY_NOTES,
            ),
        ),
        "documents": generate_rows(range(40), TEXTS),
        "customer_contacts": generate_rows(
            range(40), customer_ids, [6, 7, 7, 8, 1, 99, None]
        ),
        "customer_segments": generate_rows(
            range(25), customer_ids, [3, 4, 5, 6, 99, None]
        ),
    }
    return {
        name: make_arrow_table(schemas[name], rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def _generate_payload(rng):
    field_values = {
        "transaction_id": [1, LARGE_ID, 2**64, "7", 1.5, True, None],
        "user_id": [
            1,
            1,
            2,
            77,
            "user_1",
            "user_1",
            "User_1",
            "Ёж",
            "",
            "1",
            [1],
            {"id": 1},
            None,
        ],
        "action": ["click", 5, False, None],
        "amount": [1000, 1000.01, 12.5, -3, 1e3, 1e12, "2000", True, [], None],
        "timestamp": [
            f"2024-12-01T{time}" for time in ("22:59:59.999999", "23:00:00", "05:00:00")
        ]
        + [
            "2024-03-10T02:30:00.123456",
            "2024-02-30T01:00:00",
            "2024-12-01",
            1733011200,
            None,
        ],
        "location": ["Омск", 'a"\\\n😀', "", "null", 7, {"city": "x"}, None],
        "extra": [{"amount": 5000, "user_id": 3}, "x" * 3000],
    }
    field_names = rng.sample(list(field_values), rng.randint(5, len(field_values)))
    payload = json.dumps(
        {name: rng.choice(field_values[name]) for name in field_names},
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    malformed = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "not json",
        payload[:-1],
        payload[:30],
        f"[{payload}]",
    ]
    malformed += [
        payload + " x",
        payload + payload,
        payload + ",",
        f"{payload},{payload}",
    ]
    malformed += [payload.replace('"', "'")]
    return rng.choice(malformed if rng.random() < 0.25 else [payload, f" {payload}\n"])
