"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from revisit.schema import TREE_INPUTS

CRAWLER_USER_ID = 7
USERS = [CRAWLER_USER_ID, -3, 0, 2, 9, 10, 100, 2**40, *range(20, 32)]
MERCHANTS = [5, -1, 0, 2, 9, 10, 2**35]
UNLOGGED_USER, UNLOGGED_MERCHANT = 999, 888
# The crawler first interacts with this merchant after reaching the history length limit.
LATE_MERCHANT = 77
VALID_TIMESTAMPS = [
    "0511",
    "511",
    "0101",
    "0131",
    "0228",
    "0831",
    "0901",
    "1031",
    "1101",
    "1110",
    "1111",
    "1231",
]
EDGE_CASE_TIMESTAMPS = [
    "000",
    "0000",
    "0229",
    "0931",
    "1300",
    "2359",
    "2400",
    "1260",
    "7",
    "11111",
    "",
    " 511",
    "+511",
    "1111\n",
]
TIMESTAMPS = [*VALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS, "５１１", "n/a", None]
ACTION_TYPES = [0, 0, 0, 1, 2, 2, 3, -1, 4, None]

LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
UPLOADS = {
    "user_log/plain.csv": [
        LOG_HEADER,
        "1,2,3,4,5,0511,0",
        "",
        "1,2,3,4,5,0511,0",
        "\r",
        "1,2,3,4,,,",
        "-1,2.0,3.9,-0.5,007, 511 ,2",
        "1,2,3,4,5,0511,1234567890",
        "1234567890123456789,2,3,4,5,0511,0",
        "123456789012345678,2,3,4,5,a\rb,0",
        "1,2,3,4,5.,0511,0",
        "+1,2,3,4,5,0511,0",
        ",2,3,4,x,0511,0",
        ",2,3,4,5,0511,0",
        "1,2,3",
        "1,2,3,4,5,0511,0,",
        '""',
        LOG_HEADER,
    ],
    "user_log/2025 nov/a+b%20é.csv": [
        '\ufeff"action_type","time_stamp","brand_id","seller_id","cat_id","item_id","user_id","user_id"\r',
        '"2","0101","","4","3","2","1","ignored"\r\r',
    ],
    "user_log/no_time.csv": [
        "user_id,item_id,cat_id,seller_id,brand_id,Time_Stamp,action_type",
        "1,2,3,4,5,0511,0",
    ],
    "user_log/header_only.csv": [LOG_HEADER],
    "user_log/empty_header.csv": ["", LOG_HEADER, "1,2,3,4,5,0511,0"],
    "user_info/first.csv": [
        "user_id,age_range,gender",
        "2,6.0,1",
        "9,,",
        "10,3,1",
        "555,4,0",
        "555,5,0",
        "x,1,1",
        ",1,1",
    ],
    "user_info/second.csv": [
        "gender,user_id,age_range",
        "0,10,",
        "7,100,99.5",
        "1,556",
    ],
    "train_pairs/a.csv": ["user_id,merchant_id,label", "1,2,1", "1,2,", "1,2,0.0"],
    "test_pairs/a.csv": ["user_id,merchant_id,prob", "1,2,", "1,2,junk", "1,,0.5"],
    "aux_labels/a.csv": ["merchant_id,label", "2,-1", "2,", ",1"],
    "notes/readme.csv": ["a,b", "1,x"],
}


def _make_action(rng: Random, log_seq: int, users: list[int]) -> tuple:
    ids = (
        rng.choice(users),
        rng.randint(-2, 40),
        rng.randint(0, 6),
        rng.choice(MERCHANTS + [5] * 3),
    )
    return (
        log_seq,
        *ids,
        rng.choice([None, 0, 1, 2, 3, 11]),
        rng.choice(TIMESTAMPS),
        rng.choice(ACTION_TYPES),
    )


def _make_user_log(rng: Random) -> list[tuple]:
    rows = [
        _make_action(rng, 3 * n + 10, USERS + [CRAWLER_USER_ID] * 60)
        for n in range(1500)
    ]
    rows += [(log_seq + 1, *rest) for log_seq, *rest in rows[::9]]
    # User 55 has no valid timestamps.
    return [
        *rows,
        (4600, CRAWLER_USER_ID, 1, 1, LATE_MERCHANT, 1, "1111", 2),
        (4601, 55, 1, 9, 9, None, "n/a", 2),
    ]


def _make_log_feed(rng: Random, user_log: list[tuple]) -> list[tuple]:
    actions = [
        _make_action(rng, 5000 + n, [*USERS, CRAWLER_USER_ID, 600, 601])
        for n in range(150)
    ]
    actions += [
        (5200, 602, 900, 90, 66, 99, "1112", 2),
        (5201, 602, 800, 80, 65, 98, "1112", 2),
    ]
    actions += [_make_action(rng, 0, [CRAWLER_USER_ID])]
    # Rows whose log_seq is already in the user log: some exact duplicates, some with conflicting values.
    actions += [
        *user_log[:3],
        *(_make_action(rng, log_seq, [603]) for log_seq, *_ in user_log[3:9]),
    ]
    delays = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (0, 0, 1, 24, 70)
        for micros in (0, 1)
    ]
    rows = []
    for action in actions:
        # Daylight saving time starts in New York on this night, so 02:00-03:00 does not exist.
        since_midnight = timedelta(
            minutes=30 * rng.randint(-3, 8), microseconds=rng.choice([0, 250])
        )
        event_time = datetime(2025, 3, 9) + since_midnight
        rows.append(
            (
                *action,
                None if rng.random() < 0.1 else event_time,
                event_time + rng.choice(delays),
            )
        )
    return [*rows, *rows[::7], *rows[::21]]


def _pairs(rng: Random, count: int) -> list[tuple]:
    users = [*USERS, UNLOGGED_USER] + [CRAWLER_USER_ID] * 6
    merchants = [*MERCHANTS, UNLOGGED_MERCHANT]
    pairs = [(rng.choice(users), rng.choice(merchants)) for _ in range(count)]
    pairs += [
        (CRAWLER_USER_ID, LATE_MERCHANT),
        (55, 9),
        *((user, 5) for user in range(15, 40)),
    ]
    return [(5 * n + 2, *pair) for n, pair in enumerate(pairs)]


def _make_item_samples(rng: Random) -> list[tuple]:
    scores = [
        0.0,
        1.0,
        0.25,
        0.25,
        0.5,
        0.75,
        1e-9,
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.5,
    ]
    histories = [
        None,
        [],
        [0, 0, 0, 0],
        [1, 2],
        [1, 2, 0, 0],
        [3, None, 1, 2],
        [2, -4, 1, 1],
        [1, 0, 3, 2, -9],
    ]
    histories += [[1] * 300]
    return [
        (
            2 * n + 1,
            rng.choice([-1, 0, 1, 2, 3, 2**40]),
            rng.choice([0, 1, None]),
            rng.randint(0, 9),
            rng.randint(0, 9),
            rng.choice(scores),
            rng.choice(histories),
            rng.choice(histories),
            rng.randint(0, 1),
        )
        for n in range(201)
    ]


def _make_tree(rng: Random, depth: int) -> list[dict]:
    """Build a perfect binary tree with the root stored first and the other nodes in random order."""
    num_nodes = 2 ** (depth + 1) - 1
    positions = [0, *rng.sample(range(1, num_nodes), num_nodes - 1)]
    nodes = {}
    for i, position in enumerate(positions):
        if i < num_nodes // 2:
            split = {
                "feature": rng.choice(TREE_INPUTS),
                "threshold": rng.choice([0.0, 0.5, 1.0, 2.0, 5.0, 10.0]),
            }
            nodes[position] = split | {
                "below": positions[2 * i + 1],
                "not_below": positions[2 * i + 2],
            }
        else:
            nodes[position] = {"leaf": rng.randint(-300, 300) / 1024}
    return [nodes[position] for position in range(num_nodes)]


def _make_network_layers(rng: Random) -> list[tuple]:
    def random_weights(count: int) -> list[float]:
        return [rng.uniform(-0.2, 0.2) for _ in range(count)]

    input_dims = {
        "att_hidden": 48,
        "att_out": 16,
        "dense_1": 24,
        "dense_2": 200,
        "dense_out": 80,
    }
    layers = [
        (
            name,
            [random_weights(output_dim) for _ in range(input_dim)],
            random_weights(output_dim),
        )
        for (name, input_dim), output_dim in zip(
            input_dims.items(), (16, 1, 200, 80, 1)
        )
    ]
    return [
        *layers,
        (
            "action_embedding",
            [[0.0] * 4, *(random_weights(4) for _ in range(4))],
            [0.0] * 4,
        ),
    ]


def make_tables() -> dict[str, list[tuple]]:
    """Generate every input table, with rows in random order."""
    rng = Random(11)
    user_log = _make_user_log(rng)
    packed_logs = [
        None,
        "",
        "#",
        "1:2:3:0511:0",
        "1:2:::#1:2:3:x y:1234567890#-1:2:-3: :-1",
    ]
    packed_logs += ["a:2:3:4:5#1:2:3#1:2:3:4:0\n#:2:::"]
    ages = [None, 0, 1, 3, 8, 12, -1]
    genders = [None, 0, 1, 2, 5]
    aux_labels = [-1, -1, 0, 1, None]
    lines = [(name, text) for name, texts in UPLOADS.items() for text in texts]
    tables = {
        "user_log": user_log,
        "user_info": [
            (9, None, None),
            *((user, rng.choice(ages), rng.choice(genders)) for user in USERS[5:]),
            (12345, 7, 9),
        ],
        "train_pairs": [(*pair, rng.choice([0, 0, 1])) for pair in _pairs(rng, 96)],
        "test_pairs": [(*pair, rng.choice([None, 0.9])) for pair in _pairs(rng, 40)],
        "aux_labels": [
            (*pair, 1, None, rng.choice(aux_labels), rng.choice(packed_logs))
            for pair in _pairs(rng, 40)
        ],
        "log_feed": _make_log_feed(rng, user_log),
        "item_samples": _make_item_samples(rng),
        "csv_lines": [(2 * i + 5, name, text) for i, (name, text) in enumerate(lines)],
        "merchant_vectors": [
            (merchant, [rng.uniform(-1, 1) for _ in range(8)])
            for merchant in MERCHANTS[:-2]
        ],
        "network_layers": _make_network_layers(rng),
        "tree_model": [(7 * i - 10, _make_tree(rng, i % 4)) for i in range(30)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
