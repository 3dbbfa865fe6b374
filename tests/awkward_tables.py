"""Small input tables covering edge cases. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

from plumbline.sources import schemas
from tests.support import write_table

NAN, INFINITY = float("nan"), float("inf")
WORDS = "ka lo mi nu po qu ra si tu vo a 7 x9".split()


def write_all(folder: Path) -> str:
    """Generate and write every table with its rows in random order, and return the directory path."""
    generators = [
        (schemas.DAILY_SALES, _generate_sales),
        (schemas.ORDERS, _generate_orders),
        (schemas.STOCK_PRICES, _generate_prices),
        (schemas.SENSOR_READINGS, _generate_sensor_readings),
        (schemas.HOSPITAL_RECORDS, _generate_records),
        (schemas.CHAT_LOGS, _generate_contacts),
        (schemas.SOCIAL_POSTS, _generate_posts),
        (schemas.POST_VECTORS, _generate_post_embeddings),
        (schemas.SEARCH_QUERIES, _generate_queries),
        (schemas.DIGIT_IMAGES, _generate_digit_images),
        (schemas.XRAY_SCANS, _generate_scans),
        (schemas.NETWORK_WEIGHTS, _weights),
        (schemas.SCORED_CASES, _generate_cases),
    ]
    for table, generate_rows in generators:
        draw = random.Random(table.name)
        rows = list(generate_rows(draw))
        draw.shuffle(rows)
        write_table(folder, table, rows)
    return str(folder)


def _maybe_corrupt(draw, value, *replacements, chance=0.1):
    return draw.choice([None, *replacements]) if draw.random() < chance else value


def _add_row_ids(rows):
    return [(index * 3 - 20, *row) for index, row in enumerate(rows)]


def _generate_sales(draw):
    start = date(1969, 11, 20)
    for store_id, n_days in {1: 450, 2: 30, 3: 14, 4: 13, 5: 1}.items():
        for day in range(n_days):
            for _ in range(draw.choice([0, 1, 1, 1, 3]) if 0 < day < n_days - 1 else 1):
                yield store_id, start + timedelta(day), _maybe_corrupt(
                    draw, round(draw.gauss(50, 40), 2), NAN, -INFINITY
                )
    yield from [
        (6, start, None),
        (6, start + timedelta(9), NAN),
        (7, None, 5.0),
        (1, None, 1e6),
    ]
    yield from [
        (8, start, None),
        (8, start + timedelta(20), 3.0),
        (8, start + timedelta(40), INFINITY),
    ] * 2


def _generate_orders(draw):
    for priority, n_days in {"long": 90, "Long": 6, "": 5, None: 20}.items():
        for day in [0, n_days - 1, *draw.choices(range(n_days), k=n_days)]:
            timestamp = datetime(2021, 3, 10) + timedelta(
                day, hours=draw.choice([0, 2, 23])
            )
            yield priority, _maybe_corrupt(
                draw, timestamp, chance=0.03
            ), _maybe_corrupt(draw, draw.uniform(0, 9), NAN)
    yield from (("tiny", datetime(2021, 1, day), 0.5) for day in range(1, 10))


def _generate_prices(draw):
    rows = []
    for ticker, n_bars in {
        "A": 90,
        "a": 21,
        "B,\n": 20,
        "": 6,
        "FLAT": 70,
        "ONE": 1,
        "ZERO": 40,
        "BAD": 80,
    }.items():
        for day in draw.sample(range(n_bars), n_bars):
            close = (
                5.0
                if ticker == "FLAT"
                else 0.0 if ticker == "ZERO" and day % 9 == 0 else draw.uniform(9, 11)
            )
            row = [
                date(2022, 1, 3) + timedelta(day),
                NAN,
                close + 1,
                close - 1,
                close,
                draw.randint(1, 3),
            ]
            if ticker == "BAD":
                row[0] = _maybe_corrupt(draw, row[0], date(2022, 1, 3))
                row[2:] = [
                    *(
                        _maybe_corrupt(draw, price, NAN, INFINITY, -1.0)
                        for price in row[2:5]
                    ),
                    _maybe_corrupt(draw, 7, 0),
                ]
            rows.append((ticker, *row))
    return _add_row_ids(rows)


def _generate_sensor_readings(draw):
    rows = []
    # Machine 1's readings span the spring daylight saving time transition in New York.
    start_times = {
        1: datetime(2023, 3, 11, 0, 30),
        2: datetime(1969, 12, 31, 1, 2, 3, 456),
    }
    for machine_id, n_hours in {1: 150, 2: 60, 3: 25, 4: 24, 5: 1, 6: 40}.items():
        for hour in range(n_hours):
            for _ in range(
                draw.choice([0, 1, 1, 1, 2]) if 0 < hour < n_hours - 1 else 1
            ):
                timestamp = start_times.get(
                    machine_id, datetime(2023, 1, 1)
                ) + timedelta(hours=hour)
                if machine_id < 3 and hour:
                    timestamp = _maybe_corrupt(
                        draw, timestamp, timestamp + timedelta(minutes=20)
                    )
                values = [
                    _maybe_corrupt(
                        draw, round(draw.gauss(78, 6), 1), NAN, INFINITY, chance=0.05
                    )
                    for _ in range(3)
                ]
                rows.append(
                    (
                        machine_id,
                        timestamp,
                        *values,
                        NAN if machine_id == 6 else 15.1,
                        _maybe_corrupt(draw, hour // 5 % 2, 7),
                    )
                )
    late_rows = draw.sample(rows, 25)
    rows = [row for row in rows if row not in late_rows] + late_rows
    return _add_row_ids(
        [
            *rows,
            (7, None, 1.0, 1.0, 1.0, 1.0, 0),
            (1, datetime(2023, 3, 17, 9), 1.0, 1.0, 1.0, 1.0, 0),
        ]
    )


def _generate_records(draw):
    edge_case_numbers = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "27,0",
        "28.5d",
        "0x1p4",
        " +.25e2\t",
        "60.",
        "9.9",
        "２５",
        "25\n",
    ]
    for record_id in range(120):
        row = (
            record_id,
            record_id // 2,
            date(2022, 5, 1),
            draw.choice(["b", "é", "B", "", None]),
            draw.choice(["x", "x ", None]),
            _maybe_corrupt(
                draw,
                float(draw.randint(0, 120)),
                NAN,
                INFINITY,
                *map(float, range(121, 140)),
                chance=0.3,
            ),
            _maybe_corrupt(
                draw, f"{draw.uniform(10, 60):.1f}", *edge_case_numbers, chance=0.5
            ),
            _maybe_corrupt(draw, float(draw.randint(0, 60)), -0.5),
            _maybe_corrupt(draw, draw.randint(0, 9)),
            _maybe_corrupt(draw, round(draw.uniform(4, 12), 1), NAN),
            draw.choice(["M", " male", "\tf", "Female ", "x", "", " ", None]),
            _maybe_corrupt(draw, int(draw.random() < 0.2), -1, 2),
        )
        yield from [row] * draw.choice([1, 1, 1, 3])


def _generate_contacts(draw):
    formats = [
        "%Y-%m-%d %H:%M",
        "%d/%m/%Y %H:%M:%S",
        "%m-%d-%Y %H:%M",
        "%Y/%m/%d %H:%M",
        " %d-%b-%Y %H:%M\t",
    ]
    edge_case_timestamps = [
        *(
            "2024-03-10 02:30",
            "2024-02-29",
            "2024-02-03T04:05:06",
            "03-fEB-2024 10:00",
            "1582-10-10 00:00",
        ),
        *(
            "0001-01-01 00:00",
            "9999-12-31 23:59:59",
            "2024-01-01 10:00\n",
            "2023-02-29 10:00",
            "13-13-2024 10:00",
        ),
        *(
            "2024-01-01 24:00",
            "2024-01-01 10:00:60",
            "0000-01-01 10:00",
            "2024/01/01",
            "2024/01/01T10:00",
            "",
        ),
        *(
            "2024-1-1 10:00",
            "2024-01-01  10:00",
            "2024-01-01 10:00Z",
            "01-Foo-2024 10:00",
            "٢٠٢٤-01-01",
            "now",
            None,
        ),
    ]
    valid_timestamps = [
        (datetime(2024, 1, 1) + timedelta(hours=draw.randrange(0, 99, 7))).strftime(fmt)
        for fmt in formats * 30
    ]
    return _add_row_ids(
        (
            draw.choice(
                ["hot"] * 8
                + ["", "é", "Z", None]
                + [f"c{index}" for index in range(14)]
            ),
            ts_text,
            draw.choice(["escalation", "Escalation", "cancellation", "billing", None]),
            draw.choice(["positive", "negative", "Negative", None]),
            draw.choice(["chat", "email", "", None]),
            _maybe_corrupt(draw, draw.randint(-5, 200), chance=0.3),
            _maybe_corrupt(draw, 1),
            "session",
            _maybe_corrupt(draw, draw.randint(0, 1), 3, chance=0.3),
        )
        for ts_text in valid_timestamps + edge_case_timestamps
    )


def _generate_posts(draw):
    edge_case_texts = [
        *(
            "",
            " ",
            "null",
            '"',
            '""',
            "\\",
            'a\\"b',
            " outer ",
            "line\nfeed",
            "carriage\rreturn",
            "both\r\n",
            "\r",
        ),
        *(
            "#hash",
            "﻿mark",
            "nul\x00byte",
            "http",
            "awww.example ok",
            "http://x ka lo",
            "İSTANBUL K9",
        ),
        *("Café 🙂 गि", "123 456", "ka " * 3000, None),
    ]
    regular_texts = [
        " ".join(draw.choices(WORDS, k=draw.randint(1, 12))) for _ in range(50)
    ]
    return [
        (
            post_id,
            text,
            _maybe_corrupt(draw, draw.randint(0, 1)),
            None,
            draw.choice([0, 0, 1, None, None, 5]),
            draw.choice([*"abcdefghijklÉ", "", None]),
            draw.choice(["en", "EN", None]),
            _maybe_corrupt(draw, draw.randint(100, 130), 0, 9999, chance=0.3),
        )
        for post_id, text in enumerate(
            regular_texts + regular_texts[:8] + edge_case_texts
        )
    ]


def _generate_embedding(draw):
    """Return an exact, doubled or noisy copy of one of three centroids, or occasionally a null or invalid embedding."""
    centroid_rng = random.Random(draw.randrange(3))
    scale, noise = draw.choice([(1, 0), (2, 0), (1, 0.4), (1, 0.9)])
    vector = [
        scale * centroid_rng.gauss(0, 1) + draw.gauss(0, noise) for _ in range(64)
    ]
    invalid_vectors = [
        [],
        vector[:63],
        [*vector, 1.0],
        [0.0] * 64,
        *([value, *vector[1:]] for value in (None, NAN, -INFINITY)),
    ]
    return _maybe_corrupt(draw, vector, *invalid_vectors, chance=0.25)


def _generate_post_embeddings(draw):
    for post_id in range(2, 90):
        yield from [(post_id, _generate_embedding(draw))] * draw.choice([1, 1, 2])


def _generate_queries(draw):
    texts = [
        "KA lo",
        "mi, nu! mi nu",
        "unknown zêvéçu_2",
        "",
        None,
        "x9",
        "KA lo",
        "caf",
    ]
    return [
        (0, "po", [0.0] * 64),
        *(
            (query_id, text, _generate_embedding(draw))
            for query_id, text in enumerate(texts, 1)
        ),
    ]


def _generate_pixels(draw, size):
    pixels = [draw.randint(0, 255) for _ in range(size)]
    corrupt_images = [
        [],
        pixels[1:],
        [0] * size,
        *([*pixels[1:], value] for value in (None, -1, -2, 256)),
    ]
    return _maybe_corrupt(draw, pixels, *corrupt_images, chance=0.3)


def _generate_digit_images(draw):
    return [
        (
            image_id,
            "train",
            _generate_pixels(draw, 784),
            draw.choice([0, 4, 9, 10, -1, None]),
        )
        for image_id in range(50)
    ]


def _generate_scans(draw):
    for scan_id in range(70):
        hospital = draw.choice(["north", "North", "unknown", None])
        quality = draw.choice(["good", None])
        label = draw.choice(
            ["normal", "pneumonia", "covid19", "tuberculosis", "Normal", None]
        )
        yield from [
            (scan_id, hospital, quality, _generate_pixels(draw, 256), label)
        ] * draw.choice([1, 1, 2])


def _weights(draw):
    for network in ("b", "A"):
        for layer, (n_inputs, n_units) in enumerate(pairwise((256, 32, 16, 5)), 1):
            for unit in range(n_units):
                weights = [draw.gauss(0, 2.5 / n_inputs**0.5) for _ in range(n_inputs)]
                yield network, layer, unit, -0.4 * sum(weights), weights, None


def _generate_cases(draw):
    edge_case_scores = [
        0.0,
        1.0,
        0.5,
        0.33,
        0.66,
        0.07,
        0.29,
        0.95,
        0.01,
        0.99,
        0.99985,
        0.99975,
        1e-300,
        NAN,
        -0.1,
        1.1,
    ]
    for case_id in range(160):
        label = _maybe_corrupt(draw, draw.randint(0, 1), -1)
        segment = draw.choice(["a", "unknown", "é", None])
        yield case_id, "varied", segment, _maybe_corrupt(
            draw, draw.random(), *edge_case_scores, chance=0.6
        ), label
        yield case_id, "constant", segment, 0.5, label
        yield case_id, "perfect", segment, float(label == 1), label
        if case_id < 10:
            yield case_id, "no positive", segment, case_id / 20, 0
            yield case_id, "No negative", segment, case_id / 10, 1
            yield case_id, "no outcome", segment, case_id / 10, None
