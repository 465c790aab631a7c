"""Small input tables of edge cases. All rows, including the malformed lines, are synthetic."""

import math
import random
from pathlib import Path

from tests.building import at, write_tables

USERS = [*range(-2, 26), 2**40]
MOVIES = [*range(-1, 13), 2**35]
TEXT_USERS = [
    "7",
    "007",
    "u7",
    "U7",
    "10",
    "2",
    "gä st",
    "7\xa0",
    "ｕ",
    "𝐮",
    '"7"',
    "k=1",
]
TEXT_MOVIES = ["1", "01", "10", "2", "m 3", "ö", "𝐦", "ｍ", "A", "a"]
RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 5.0]
EDGE_CASE_NUMBERS = [
    "+4.50",
    "3e0",
    ".5",
    "5.",
    "-1",
    "0",
    " 4 ",
    "\x1f2\x0b",
    "",
    "NaN",
    "1e999",
    "4d",
]
EDGE_CASE_NUMBERS += [
    "0x10",
    "٣",
    "3,5",
    "4\xa0",
    "4\u2028",
    "1_0",
    ".",
    "e5",
    "4\x7f",
    "Infinity",
]
EDGE_CASE_COUNTS = [
    "+3",
    "007",
    "0",
    "-2",
    "2.0",
    "1e1",
    "",
    " 5 ",
    str(2**33),
    str(2**63),
    "x",
]
EDGE_CASE_IDS = ["", " ", " 7 ", "a:b", "a,b", "a\tb", "7\t", "\x012"]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        output_dir, **_generate_typed_tables(rng), **_generate_line_tables(rng)
    )


def _generate_typed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    events = []
    for _ in range(300):
        minute = choice([0, 90, 182, 304, 305, 335, 360]) * 1440 + choice(
            [-1, 0, 30, 60, 61, 120]
        )
        delay = choice([0, 0, 0, -5, 2880, 2881, 60_000])
        timestamps = at(minutes=minute), at(minutes=minute + delay)
        events.append(
            (choice(USERS), choice([0, 0, *MOVIES]), choice(RATING_VALUES), *timestamps)
        )
    day = at(days=40)
    events += [
        (3, 0, choice(RATING_VALUES), at(days=9, seconds=second), at(days=9))
        for second in range(25)
    ]
    events += [
        (4, 5, value, day, day)
        for value in (None, math.nan, math.inf, -math.inf, -1, 70)
    ]
    events += [(None, 1, 4, day, day), (1, None, 4, day, day), (1, 20, 4, None, day)]
    events += [
        (50, 50, 5, day, day),
        (51, 1, 3, day, day),
        (52, 60, 4, at(days=340), day),
    ]
    events += [(user, movie, 4, day, day) for user in (60, 61) for movie in (70, 71)]
    ratings = [(event_id, *event) for event_id, event in enumerate(events)]
    requests = [
        (
            request_id,
            choice([None, 99, *USERS[:8]]),
            choice([None, -1, 0, 1, 3, 2000, 2**31 - 1]),
            at(days=choice([0, 90, 305]), minutes=choice([-61, -60, 0, 1, 30, 60])),
        )
        for request_id in range(60)
    ]
    genres = [
        None,
        [],
        ["drama"],
        ["war", None, "war"],
        ["Drama", "war"],
        ["comedy", "drama"],
    ]
    availability = [True, True, False, None]
    return {
        "ratings": ratings + ratings[::17],
        "list_requests": requests + requests[::7],
        "movies": [
            (
                movie,
                choice([None, " A, B ", "Ö"]),
                None,
                choice(genres),
                choice(availability),
            )
            for movie in [*MOVIES[1:], 98]
        ],
        "viewers": [
            (
                user,
                choice([None, -1, 0, 1, 29, 119, 120]),
                choice([None, "", " f", "F"]),
                "Cook ",
                None,
            )
            for user in [*USERS[2:], 50, 99]
        ],
        "retractions": [
            (
                retraction_id,
                choice([50, 99, *USERS[:8]]),
                choice([None, 0, 1]),
                at(days=choice([0, 90, 400])),
            )
            for retraction_id in range(15)
        ],
        "orders": [(order, choice([None, *USERS[:12]])) for order in range(40)],
        "lineitem": [
            (
                rng.randrange(42),
                choice([None, *MOVIES]),
                choice([None, math.nan, -5, 10, 21, 40, 41]),
            )
            for _ in range(200)
        ],
    }


def _generate_line_tables(rng: random.Random) -> dict[str, list[tuple]]:
    valid_values = {
        "u": TEXT_USERS,
        "a": TEXT_MOVIES,
        "b": TEXT_MOVIES,
        "r": ["1", "2.5", "3", "4.0", "4.5", "5"],
        "w": ["4.0", "7.5", "41.0", "201.0", "1.2E10"],
        "c": ["1", "2", "16", "80"],
    }
    edge_cases = {
        "u": EDGE_CASE_IDS,
        "a": EDGE_CASE_IDS,
        "b": EDGE_CASE_IDS,
        "r": EDGE_CASE_NUMBERS,
        "w": EDGE_CASE_NUMBERS,
    }

    def generate_lines(layout: str, count: int) -> list[str]:
        def make_line(**overrides: str) -> str:
            return layout.format(
                **{name: rng.choice(valid_values[name]) for name in valid_values}
                | overrides
            )

        lines = [make_line() for _ in range(count)]
        for name, values in {**edge_cases, "c": EDGE_CASE_COUNTS}.items():
            lines += [
                make_line(**{name: value})
                for value in values
                if f"{{{name}}}" in layout
            ]
        suffixes = ("\t ", ",x", "\tx", ":")
        lines += [
            f"{prefix}{make_line()}{suffix}"
            for prefix in ("", " \t")
            for suffix in suffixes
        ]
        return (
            lines
            + [lines[0][:length] for length in range(len(lines[0]))]
            + lines[:3]
            + [" \t", ",,"]
        )

    def to_rows(texts: list[str]) -> list[tuple]:
        return [
            (line_id, f"file-{line_id // 40}", text)
            for line_id, text in enumerate(texts)
        ]

    dumps = [("tab", text) for text in generate_lines("{u}\t{a}\t{r}\t900", 10)]
    dumps += [
        ("colons", text)
        for text in [*generate_lines("{u}::{a}::{r}", 10), "1:::2::3", "1\t2\t3"]
    ]
    dumps += [("pipes", "1\t2\t3"), ("", "1,2,3")]
    return {
        "rating_lines": to_rows(generate_lines("{u},{a},{r}", 40)),
        "history_lines": to_rows(
            [*generate_lines("{u}\t{a}:{r},{b}:4", 6), "7\t:3,,A,a:1:2,A:5"]
        ),
        "matrix_lines": to_rows(generate_lines("{a}:{b}\t{c}", 80)),
        "contribution_lines": to_rows(generate_lines("{u}:{a}\t{w},{c}", 80)),
        "prediction_lines": to_rows(generate_lines("{u}\t{a}:{r}", 80)),
        "rating_dumps": [
            (line_id, "dump", *dump) for line_id, dump in enumerate(dumps)
        ],
    }
