"""A small, fully synthetic e-commerce dataset that combines all test edge cases in one set of tables."""

import json
import random
from functools import cache

from tests.support import make_action, make_ad_records, parse_utc

HOUR, DAY = 3600, 86400
BIG_ID = 2**62 + 1

# Deliberately malformed synthetic test values.
BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-01-10 24:00:00",
    "2024-01-10 10:00:60",
    "2024-01-10T10:00:00",
    "2024-01-10 10:00",
    "2024-01-10 10:00:00\n",
    " 2024-01-10 10:00:00",
    "2024-1-10 10:00:00",
    "２０２４-01-10 10:00:00",
    "0000-00-00 00:00:00",
]
EDGE_CASE_ID_LISTS = ["", ",", "1,,2,", " 7,7", "3,3,3", "x_y,é", "10,9\n", "01,1"]
KEYWORDS = [
    "lamp",
    "LAMP ",
    "desk\tlamp",
    "Desk　 Lamp",
    " lamp ",
    "ÉTÉ",
    "été",
    "台灯",
    " \n",
    "",
    "😀",
    "ｚ",
]
BAD_LINES = [
    None,
    "",
    " ",
    "1705838400000 north",
    "1705838400000 north  1 1",
    " 1705838400000 north a 1 1",
    "1705838400000 north a 1 ",
    "1705838400000\tnorth\ta\t1\t1",
    "-5 north a 1 1",
    "17058384000000 north a 1 1",
    "999999999999999999 north a 1 1",
    "１７０５ north a 1 1",
    "1705838400000\n north a 1 1",
]
TASK_PARAMS = [
    {
        "startDate": "2024-01-05",
        "endDate": "2024-01-25",
        "targetPageFlow": "1,2,3,4,5,6,7",
    },
    {
        "startDate": "2024-01-05",
        "endDate": "2024-01-25 00:00:00",
        "targetPageFlow": "1,2,1,2,2",
        "note": "周报",
    },
    {
        "startDate": "2024-01-10 00:59:30",
        "endDate": "2024-01-10 03:00:00",
        "targetPageFlow": "3,4,,5, 6,07,1,2",
    },
    {"startDate": " ", "endDate": None, "targetPageFlow": f"1,2,-3,{BIG_ID}"},
    {"endDate": "2024-01-11", "targetPageFlow": [1, 2, 3, 4]},
    {"startDate": "2024-01-20", "endDate": "2024-01-10", "targetPageFlow": "1,2"},
    {"startDate": "2030-01-01", "targetPageFlow": "1,2"},
    {},
    {"startDate": "2024-02-30"},
    {"startDate": 20240101},
    {"endDate": "\t"},
    [{"startDate": "2024-01-05"}],
    None,
]


def _make_random_action(
    rng: random.Random, session_id, user_id: int, page_id: int, action_time
) -> dict:
    def make_id_list(max_id: int) -> str:
        valid_ids = ",".join(
            str(rng.randint(1, max_id)) for _ in range(rng.randint(1, 4))
        )
        return rng.choice(EDGE_CASE_ID_LISTS) if rng.random() < 0.15 else valid_ids

    fields = {"user": user_id, "city_id": rng.randint(1, 5)}
    for action_type in rng.choices(
        ["click", "order", "pay", "search", "other"],
        [10, 3, 2, 4, 1],
        k=1 + (rng.random() < 0.1),
    ):
        if action_type == "click":
            fields |= {
                "click": rng.randint(1, 14),
                "product": rng.choice([-1, BIG_ID, *range(1, 10)]),
            }
        elif action_type == "search":
            fields["search_keyword"] = rng.choice(KEYWORDS)
        elif action_type == "other":
            fields["product"] = rng.choice([-1, 2])
        else:
            fields[action_type] = make_id_list(6)
            fields[f"{action_type}_product_ids"] = rng.choice(
                [None, "1,2", "1,2", make_id_list(8), make_id_list(8)]
            )
    row = make_action(session_id, page_id, action_time, **fields)
    return (
        row
        if rng.random() < 0.95
        else {**row, "action_date": rng.choice([None, "", "20240110", "2024-01-26"])}
    )


def _make_actions(rng: random.Random) -> list[dict]:
    page_ids = [1, 2, 3, 4, 5, 6, 7, 9, 10, -3, BIG_ID]
    gap_seconds = [0, 0, 1, 1, 5, 30, 60, 61, 1799, 1800, 1801, HOUR]
    session_ids = [f"s_{i}" for i in range(70)] + [
        "",
        "S_1",
        "会话",
        "x" * 300,
        None,
        "crawler",
    ]
    records = []
    for session_id in session_ids:
        user_id, page_id = rng.choice([*range(1, 13), BIG_ID]), 1
        offset_seconds = rng.choice(
            [-6, -5, 0, 0, 1, 3, 11, 12, 13, 15]
        ) * DAY + rng.choice([-90, 0, HOUR - 40, 5 * HOUR])
        for _ in range(
            500 if session_id == "crawler" else rng.choice([1, 2, 8, 14, 25])
        ):
            action_time = (
                rng.choice(BAD_TIMES) if rng.random() < 0.05 else offset_seconds
            )
            row = _make_random_action(
                rng, session_id, user_id + (rng.random() < 0.05), page_id, action_time
            )
            records += [row] * rng.choice([1] * 12 + [2, 9])
            page_id = (
                page_id + 1
                if 1 <= page_id < 7 and rng.random() < 0.75
                else rng.choice(page_ids)
            )
            offset_seconds += rng.choice(gap_seconds)
    records += [
        make_action("over_the_hour", page_id, HOUR - 4 + page_id)
        for page_id in range(1, 8)
    ]
    records += [
        make_action("hourly", page_id, page_id * 3 * HOUR, click=1, product=page_id)
        for page_id in range(1, 8)
    ]
    records += [
        make_action("at_the_bounds", 1, action_time, click=13)
        for action_time in ("2024-01-05 00:00:00", "2024-01-25 00:00:00")
    ]
    records += [
        make_action(
            "ancient", page_id, f"1969-12-31 23:59:5{page_id}", click=2, product=3
        )
        for page_id in (1, 2)
    ]
    records += [
        make_action(
            "bulk", 5, n, order="1", order_product_ids=",".join(map(str, range(n, 60)))
        )
        for n in range(4)
    ]
    for delay in (-1, 0, 1800, 1801):
        records.append(
            make_action(
                f"waits_{delay}",
                6,
                12 * DAY - 10,
                order="1",
                order_product_ids="4,5",
                user=7,
            )
        )
        records.append(
            make_action(
                f"waits_{delay}",
                7,
                12 * DAY - 10 + delay,
                pay="1",
                pay_product_ids="4,5",
                user=7,
            )
        )
    rng.shuffle(records)
    return records


def _make_ad_log(rng: random.Random) -> list[dict]:
    midnight_ms = int(parse_utc("2024-01-22").timestamp() * 1000)
    locations = ["north a", "north b_c", "north_b c", "南 a", "North a"]
    ad_ids = ["1", "2", "3", "9", "10", "b_c", "c", 'q"\\é']
    user_ids = [
        *map(str, range(1, 13)),
        "007",
        "+7",
        "a",
        "a_b",
        "guest_1",
        "GUEST_1",
        str(BIG_ID),
    ]
    messages = []

    def add_click(
        event_ms: int,
        user_id: str,
        ad_id: str,
        location: str | None = None,
        delay: int | None = None,
    ) -> None:
        line = (
            f"{event_ms} {location or rng.choice(locations)} {user_id} {ad_id}"
            + rng.choice([""] * 9 + [" ", " extra  fields"])
        )
        messages.append(
            (
                line,
                event_ms
                + (
                    rng.choice([0, 300, 300, 7000, -600_000, DAY * 1000])
                    if delay is None
                    else delay
                ),
            )
        )

    for _ in range(500):
        day_offset = rng.choice([-1, 0, 0, 0, 1, 3, 5, 6])
        add_click(
            midnight_ms
            + day_offset * DAY * 1000
            + rng.randint(-2 * HOUR, 6 * HOUR) * 500,
            rng.choice(user_ids),
            rng.choice(ad_ids),
        )
    for user_id, num_clicks, interval_ms in (
        ("n99", 99, 700),
        ("n100", 100, 700),
        ("n101", 101, 60_000),
        ("7", 260, 900),
    ):
        for i in range(num_clicks):
            add_click(
                midnight_ms + HOUR * 1000 + i * interval_ms,
                user_id,
                "1" if i < 180 else rng.choice(ad_ids),
            )
    for i in range(-60, 60):
        add_click(midnight_ms + i * 1000, "evader", "2")
    for i in range(4):
        for user_id in ("r1", "r2") if i < 3 else ("r1", "r4"):
            add_click(
                midnight_ms + i * 5000 + rng.randint(0, 999), user_id, "3", "north a"
            )
        for user_id in ("r2", "r3", "guest_1"):
            add_click(midnight_ms + (i + 9) * 5000, user_id, "9", "南 a")
    for offset_ms in (-DAY * 1000 - 1, -DAY * 1000, -1_800_001, -1_800_000, 0, 0, 1):
        add_click(midnight_ms - 10_000 + offset_ms, "7", rng.choice(ad_ids))
    for delay in (HOUR * 1000, HOUR * 1000 + 1):
        add_click(midnight_ms - 1, "2", "1", delay=delay)
    end_ms = midnight_ms + 8 * DAY * 1000 + 30_000
    for minutes in (-61, -60, -59, -1, 0, 1):
        add_click(
            end_ms + minutes * 60_000, "3", "1", delay=-minutes * 60_000 - 120_000
        )
    messages += [
        ("1705881600 north a 1 1", midnight_ms),
        ("0001705881600 north a 1 1", midnight_ms),
        ("oops", end_ms),
    ]
    messages += [(line, midnight_ms) for line in BAD_LINES] + [
        (line, arrival_ms + 9000) for line, arrival_ms in messages[:20]
    ]
    rng.shuffle(messages)
    return make_ad_records(messages)


@cache
def odd_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ages = [-1, 0, 9, 10, 19, 35, 35, 99, 100, 124, 50, 20]
    users = zip([*range(1, 11), 99, BIG_ID], ages, ["m", "F", None, "", " m", "f"] * 2)
    user_counters = {
        "2024-01-22_3_1": 98,
        "2024-01-21_4_2": 150,
        "2024-01-19_5_1": 150,
        "2024-01-22_a_b_c": 99,
        "2024-01-22_guest_1_2": 3,
        "2024-01-22_6_1_": 99,
        "2024-01-22 10:00:00_6_1": 99,
        "2024-02-30_6_1": 1,
        "2024-01-22__1": 1,
        "": 1,
    }
    geo_counters = {
        "2024-01-22_north_b_c_1": 5,
        "2024-01-19_南_a_2": 7,
        "2024-01-22 10:00:00_north_a_1": 2,
        "?": 0,
    }
    raw_task_params = [
        *map(json.dumps, TASK_PARAMS),
        None,
        "",
        '{"startDate": "2024',
        "{} trailing",
        "{'startDate': ''}",
    ]
    return {
        "user_visit_action": _make_actions(rng),
        "ad_click_log": _make_ad_log(rng),
        "user_info": [
            {"user_id": user_id, "age": age, "gender": gender}
            for user_id, age, gender in users
        ],
        "product_info": [
            {
                "product_id": product_id,
                "product_name": f'"item"\n{product_id}',
                "extend_info": label,
            }
            for product_id, label in zip(
                [1, 2, 3, 4, 5, 777], ["own_stock", "MARKETPLACE", None, ""] * 2
            )
        ],
        "city_info": [
            {"city_id": city_id, "area": area}
            for city_id, area in enumerate(["north", "north", None, "南"], 1)
        ],
        "ad_blacklist": [
            {"user_id": user_id} for user_id in ("2", "guest_1", "007", "closed")
        ],
        "ad_user_counters": [
            {"counter_field": field, "stored_count": n}
            for field, n in user_counters.items()
        ],
        "ad_geo_counters": [
            {"counter_field": field, "stored_count": n}
            for field, n in geo_counters.items()
        ],
        "analysis_tasks": [
            {
                "task_id": {0: "", 1: "a/b='c'", 2: "长" * 200}.get(i, f"t{i}"),
                "params": params,
            }
            for i, params in enumerate(raw_task_params)
        ],
    }
