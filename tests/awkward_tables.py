"""Generate small test tables with a high density of edge cases. All data is synthetic.

Each table is skewed, with a third or more of its rows on one hot key. Timestamps cluster around
window and day boundaries and often tie. The data also includes null and blank fields, extreme ids,
duplicate records and out-of-order events.
"""

import random
from datetime import UTC, datetime

from tests.support import ts_at, write_feed
from tillstream.plans.marketing import OPTED_OUT_DEVICE_ID
from tillstream.sources import feeds

_IDS = [7] * 12 + [0, -5, 2**63 - 1, -(2**63), *range(10, 24)]
_TRANSACTIONS = ["busy"] * 12 + [
    "",
    " ",
    "A",
    "a",
    "a ",
    "\t",
    *(f"t{n}" for n in range(12)),
]
_URLS = ["/"] * 6 + ["/a", "/A", "/b?q=1,2", "/ü", "/\U0001f600", "/～", "/c", "/d"]
_OUTLIER_TIMESTAMPS = [datetime(1970, 1, 1, tzinfo=UTC), ts_at(-30 * 86400)]

# Deliberately corrupt lines.
_MALFORMED_LOG_LINES = [
    "",
    "# rotated",
    "192.0.2.1 - - 09/03/2024:00:00:01 +0000 GET",
    "192.0.2.1 - - 09/03/2024:00:00:01 +0000 GET \t",
    "192.0.2.1  - - 09/03/2024:00:00:01 +0000 GET /",
    "192.0.2.1 - - 30/02/2024:00:00:01 +0000 GET /",
    "192.0.2.1 - - 09/03/2024:24:00:00 +0000 GET /",
    "192.0.2.1 - - 09/03/2024:00:00:60 +0000 GET /",
    "192.0.2.1 - - 9/3/2024:00:00:01 +0000 GET /",
    "192.0.2.1 - - 09/03/2024:00:00:01  +0000 GET /",
]
_EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "+5",
        "-0",
        "007",
        " 8\t",
        "1.0",
        "1e3",
        "x",
        '"3"',
        "٣",
        "5\u2028",
        "5\x7f",
        "-1",
    ],
    *map(str, [2**31, 2**63, -(2**63), 253402300799, 253402300800, 1710000000000]),
]


def write_edge_case_tables(output_dir):
    rng = random.Random(1)
    choice = rng.choice

    def random_ts(jitter, boundaries=(0, 900, 1800, 3600, 86400, 3 * 86400)):
        if rng.random() < 0.01:
            return choice(_OUTLIER_TIMESTAMPS)
        return ts_at(
            choice(boundaries)
            + rng.randint(-jitter, jitter)
            + choice([0] * 8 + [0.5, 1e-6])
        )

    def generate_feed(feed, n_rows, make_row):
        rows = [
            [None if rng.random() < 0.02 else value for value in make_row()]
            for _ in range(n_rows)
        ]
        rows += rng.choices(rows, k=n_rows // 10)
        ts_index = list(feed.fields).index("ts")
        rows.sort(
            key=lambda row: (row[ts_index] or ts_at(0)).timestamp() + random_delay()
        )
        write_feed(output_dir, feed, rows)

    def random_delay():
        return rng.random() * choice([0, 0, 0, 10, 10, 200, 5000])

    behaviors = ["pv"] * 8 + ["cart", "cart", "fav", "buy", "PV", " pv", ""]
    generate_feed(
        feeds.USER_BEHAVIOR,
        1200,
        lambda: (
            choice(_IDS),
            choice(_IDS),
            choice([1, 1, 2, -3]),
            choice(behaviors),
            random_ts(4),
        ),
    )
    ip_addresses = ["192.0.2.1"] * 6 + ["", "192.0.2.2", "2001:db8::1"]
    outcomes = ["fail"] * 12 + ["success"] * 3 + ["FAIL"]
    generate_feed(
        feeds.LOGINS,
        700,
        lambda: (choice(_IDS), choice(ip_addresses), choice(outcomes), random_ts(12)),
    )
    provinces = ["north", "North", "", "süd"]
    generate_feed(
        feeds.AD_CLICKS,
        1200,
        lambda: (
            choice(_IDS),
            choice([1] * 9 + [2, 3, 4]),
            choice(provinces),
            choice(["a", " "]),
            random_ts(6),
        ),
    )
    device_ids = ["busy"] * 30 + [
        OPTED_OUT_DEVICE_ID,
        *(f"device-{n}" for n in range(60)),
    ]
    funnel_stages = ["Click"] * 6 + [
        "Download",
        "Download",
        "Install",
        "Unistall",
        "Uninstall",
    ]
    channels = ["store", "Store", "", "start", "é"]
    generate_feed(
        feeds.MARKETING_EVENTS,
        500,
        lambda: (
            choice(device_ids),
            choice(funnel_stages),
            choice(channels),
            random_ts(3),
        ),
    )
    order_ids = [7] * 100 + list(range(200))
    event_types = ["create"] * 4 + ["pay"] * 4 + ["modify", "Pay"]
    generate_feed(
        feeds.ORDER_EVENTS,
        700,
        lambda: (
            choice(order_ids),
            choice(event_types),
            choice(_TRANSACTIONS),
            random_ts(12, (0, 900, 1800)),
        ),
    )
    generate_feed(
        feeds.RECEIPTS,
        400,
        lambda: (
            choice([*_TRANSACTIONS, "stray"]),
            choice(["card", "", "é"]),
            random_ts(25, (0, 900)),
        ),
    )
    values = [1.5, -2.25, 0.0, float("nan"), float("inf"), float("-inf")]
    generate_feed(
        feeds.EVENTS,
        300,
        lambda: (
            1,
            random_ts(700),
            choice(_IDS),
            choice(["a", "A", ""]),
            choice(values),
        ),
    )
    write_feed(
        output_dir,
        feeds.CLICK_REVIEWS,
        [(n, choice([True, False, None])) for n in range(5, 22)],
    )

    request_offsets = rng.choices(range(-200, 200), k=500)
    requests = sorted(
        (seconds + min(random_delay(), 900), ts_at(seconds))
        for seconds in request_offsets
    )
    log_lines = [
        f"{choice(ip_addresses)} - - {ts:%d/%m/%Y:%H:%M:%S} +0800 GET {choice(_URLS)}"
        + choice(["", "", "\t", " HTTP/1.1"])
        for _, ts in requests
    ]
    write_feed(
        output_dir,
        feeds.ACCESS_LOG,
        [(line,) for line in log_lines + _MALFORMED_LOG_LINES],
    )

    def make_landing_row():
        epoch_seconds = int(random_ts(4, (0, 900, 7200)).timestamp())
        feed_name, fields = choice(
            [
                (
                    "user_behavior",
                    [choice(_IDS), choice(_IDS), 1, choice(behaviors), epoch_seconds],
                ),
                (
                    "logins",
                    [
                        choice(_IDS),
                        choice(ip_addresses),
                        choice(outcomes),
                        epoch_seconds,
                    ],
                ),
                ("ad_clicks", [choice(_IDS), 1, choice(provinces), "a", epoch_seconds]),
                (
                    "order_events",
                    [
                        rng.randrange(250),
                        choice(event_types),
                        choice(_TRANSACTIONS),
                        epoch_seconds,
                    ],
                ),
                ("receipts", [choice(_TRANSACTIONS), "card", epoch_seconds]),
                (choice(["Logins", "", "é/" * 200]), [1, "", "fail", epoch_seconds]),
            ]
        )
        raw_fields = [
            choice(_EDGE_CASE_FIELDS) if rng.random() < 0.12 else str(field)
            for field in fields
        ]
        line = ",".join(
            choice(
                [raw_fields] * 12
                + [raw_fields[:-1], [*raw_fields, "extra"], [" \t"], []]
            )
        )
        return feed_name, f"{feed_name}-{rng.randrange(2)}.csv", line

    write_feed(
        output_dir, feeds.LANDING_LINES, [make_landing_row() for _ in range(1200)]
    )
