"""Small synthetic input tables with deliberately dirty data and edge cases."""

import random
from pathlib import Path

from tests.support import at, click, event, labeled, view, write_inputs

# Hours around the end of a leap day, midnight, and the boundaries of the default time ranges.
HOURS = [
    "2024-02-19 00",
    "2024-02-27 22",
    "2024-02-29 23",
    "2024-03-01 00",
    "2024-03-03 09",
    "2024-03-05 20",
    "2024-03-05 21",
    "2024-03-06 22",
    "2024-03-06 23",
]
SLOTS = ["1"] * 8 + [
    "2",
    "2",
    "3",
    "3",
    "10",
    "01",
    " ",
    "5000000000",
    "슬롯",
    "\U0001f600",
    "～",
]
ADVERTISERS = ["shop"] * 5 + ["Shop", "가게", "odd", "", "null"]
IP_ADDRESSES = ["10.0.0.1"] * 5 + [
    "10.0.0.255",
    "10.0.1.0, 192.0.2.1",
    "010.000.000.017:8080",
    "255.255.255.255",
    "0.0.0.0",
    "256.1.1.1",
    "1-2-3-4",
    "1\n2\n3\n4",
    "12345678901234567890123",
    "::1",
    " ",
]
BROWSERS = ['{"code":"CH"}'] * 12 + [
    "",
    '{"code": 7}',
    '{"a":{"code":"WV"},"code":"CH"}',
    '{"code":"a\\"b,c}"}',
    '{"code":"' + "x\\y" * 5000,
]
PRODUCT_CODES = ["p1", "p1", "p2", "P1", "", "null"]


def write_edge_case_inputs(folder: Path) -> str:
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp(hours=HOURS) -> str:
        return f"{choice(hours)}:{choice([0, 0, 5, 8, 9, 15, 30, 58, 59]):02d}:{choice([0, 59]):02d}"

    events = [
        event(
            choice("VVVVVVCCCvR"),
            random_timestamp(),
            choice([*SLOTS, ""]),
            choice(["k", "k", "k", "K", "m", "n", ""]),
            choice([*IP_ADDRESSES, ""]),
            ad_type=choice(["AD"] * 8 + ["RC", "ad", ""]),
            ad_product=choice(
                ["mba", "banner", "sky_m", "ico", "scn", "mct", "pnt", "Banner", ""]
            ),
            adver_id=choice(ADVERTISERS),
            product_code=choice(PRODUCT_CODES),
            platform=choice(["web", "W", "w", "w", "m", "Web"]),
            browser=choice(BROWSERS),
            os_code=choice(["win"] * 6 + ["", None]),
            kwrd_seq=choice(["1", "", None]),
            gender=choice(['"', "a\tb\r\n", None]),
        )
        for _ in range(1500)
    ]
    bot_events = [view("21:10:00", "1", "bot")] * 700 + [
        click("21:10:00", "1", "bot")
    ] * 3

    history = [
        labeled(
            random_timestamp(HOURS[:5]),
            int(rng.random() < 0.3),
            random_sample=choice([None, 0.25, 0.3, 0.97, rng.random(), rng.random()]),
            media_script_no=choice(SLOTS),
            site_code=choice(["k", "K", ""]),
            adver_id=choice(ADVERTISERS),
            remote_ip=choice(IP_ADDRESSES),
            advrts_prdt_code=choice(["01"] * 6 + ["null", None]),
            advrts_tp_code=choice(["AD"] * 8 + ["ALL", None]),
            pltfom_tp_code=choice(["01", "01", "01", "02", "null", None]),
            pcode=choice([*PRODUCT_CODES, None]),
            pname=choice(["name", None]),
            browser_code=choice(['"CH"', '"CH"', '"CH"', "", None]),
            kwrd_seq=choice(["1", "2", "9", "", " ", None]),
            os_code=choice(["win", "win", "win", "", "vacant", None]),
            batch_dttm=at(
                choice(
                    ["2024-02-27 22:15:00", "2024-02-27 22:15:01", "2024-03-04 01:00"]
                )
            ),
        )
        for _ in range(2500)
    ]
    duplicate_history = [labeled("2024-02-29 23:02:00", random_sample=0.51)] * 1250

    stats = [
        (
            choice(
                [20240218, 20240219, 20240229, 20240230, 20240301, 20240305, 20240307]
            ),
            choice(["00", "09", "23", "7", "24", ""]),
            "01",
            choice(["01", "01", "02"]),
            choice(["01", "01", "02", "1"]),
            "k",
            choice([1, 2, 5_000_000_000]),
            choice(["01", "01", "03"]),
            "shop",
            choice([0, 70_000]),
            3,
            choice([-1, 0, 1, 2]),
        )
        for _ in range(400)
    ]

    return write_inputs(
        folder,
        ad_log=events + events[:50] + bot_events,
        labeled_history=history + duplicate_history,
        hourly_stats=stats,
        shop_products=[
            ("shop", "p1", "first", 10),
            ("shop", "p1", "again ", -1),
            ("shop", "p2", "긴" * 5000, None),
            ("shop", None, "no code", 2**40),
            ("shop", "", "", 0),
            ("가게", "p1", None, 5),
            (None, "p1", "no owner", 7),
        ],
        product_links=[
            ("shop", "p1", 1),
            ("shop", "p1", 1),
            ("shop", "p1", 2),
            ("shop", "p2", 1),
            ("shop", None, 1),
            ("가게", "p1", 3),
            ("가게", "p2", 99),
            (None, "p1", 1),
            ("odd", "p1", None),
        ],
        standard_categories=[
            (1, "home", "a", "b"),
            (2, "", None, None),
            (3, None, "c", "d"),
        ],
        advertiser_links=[
            ("shop", 3),
            ("shop", 4),
            ("shop", 4),
            ("shop", 5),
            ("가게", 3),
            ("odd", 5),
            ("Shop", 7),
            ("Shop", 8),
            ("", 3),
            (None, 3),
            ("null", None),
        ],
        category_tree=[
            (1, 100, 0, 1, "top", "01", None),
            (2, 200, 100, 2, "middle", "01", None),
            (12, 200, 100, 2, "same number", "01", None),
            (3, 1000, 200, 3, "leaf", "01", None),
            (4, 999, 200, 3, None, "01", None),
            (5, None, 200, 3, "unnumbered", "01", None),
            (6, 600, 555, 3, "orphan", "01", None),
            (7, 700, 800, 3, "ring", "01", None),
            (8, 800, 700, 2, "ring", "01", None),
            (9, 900, 900, None, "news", "02", 1),
            (10, 901, None, 1, "news again", "02", 1),
            (11, 902, 1000, 4, None, None, 17),
            (13, 903, 0, 1, "games", "02", 2),
            (14, 904, 0, 1, "unused", "02", 18),
        ],
        media_sites=[
            (1, "pub", 1),
            (2, None, 2),
            (3, "pub", 17),
            (4, "pub", 18),
            (5, "pub", None),
        ],
        ad_slots=[
            (1, 2, "pub", "t", "Y", "01"),
            (2, 1, "other", "t", "N", "01"),
            (3, 2, "pub", None, "N", "01"),
            (4, 4, "pub", "t", "N", "01"),
            (5, None, "pub", "t", "N", "01"),
            (10, 3, "pub", "t", "N", "01"),
            (5_000_000_000, 2, "pub", "t", "N", "01"),
        ],
        slot_params=[
            (1, "01", "14", "01", "04"),
            (1, "01", "03", "01", "4"),
            (2, "01", "2", "02", "04"),
            (2, "01", "10", "03", "04"),
            (3, "01", None, "01", "04"),
            (3, "01", "03", "99", "04"),
            (4, "01", "03", "01", "04"),
            (10, "01", "03", "04", "04"),
            (5_000_000_000, None, "10", "05", "04"),
            (None, "01", "03", None, "04"),
        ],
        code_dictionary=[
            ("MEDIA_SIZE_CODE", "01", "300_250", "Y", None),
            ("MEDIA_SIZE_CODE", "02", " 728 _90_x", "N", ""),
            ("MEDIA_SIZE_CODE", "03", "300_0"),
            ("MEDIA_SIZE_CODE", "04", "+3_1234567890"),
            ("MEDIA_SIZE_CODE", "05", "160_600"),
            ("MEDIA_SIZE_CODE", "05", "160_600\n"),
            ("MEDIA_SIZE_CODE", "99", "1_1"),
            ("MEDIA_SIZE_CODE", None, "1_1"),
            ("KEYWORD", "1", "b"),
            ("KEYWORD", "1", "B"),
            ("KEYWORD", "2", None),
            ("keyword", "9", "lower case"),
            ("IP_RANGE", "0.0.0.1-255.255.255.255", "world"),
            ("IP_RANGE", "10.0.0.0-10.0.0.255", "b town"),
            ("IP_RANGE", "10.0.0.1-10.0.1.0", "a town"),
            ("IP_RANGE", "10.0.0.17-10.0.0.17", "house"),
            ("IP_RANGE", "10.0.0.1-10.0.0.1", None),
            ("IP_RANGE", "10.0.0.2-10.0.0.0", "reversed"),
            ("IP_RANGE", "10.0.0.1-10.0.0.2-", "malformed"),
            (None, None, None),
        ],
    )
