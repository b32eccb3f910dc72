"""Generate small edge-case tables with ties, duplicates, nulls, malformed values and a skewed key.

All data is synthetic, including the corrupted responses and pages.
"""

import json
from datetime import date
from pathlib import Path
from random import Random

from stocktide.sources import tables
from tests.building import (
    HEADER,
    SEASONAL_MONTHLY_SALES,
    cell,
    timestamp_for_day,
    make_fetch_result,
    append_input_file,
    make_monthly_observations,
    make_page,
    make_payload,
)

AREAS = ["US", "east", "west", "north", "unlisted", ""]
CODES = ["448", "4481", "44811", "44", "452", "9", "", " 448", None]
NON_NUMERIC_CELLS = [
    None,
    "(S)",
    "(NA)",
    "(D)",
    "(X)",
    "(s)",
    "",
    "z",
    "1,2",
    "1d",
    "NaN",
    "7\n",
    "0x1p3",
]
EDGE_CASE_NUMBERS = [
    "Z",
    "0",
    "-0",
    "-25",
    " 12 ",
    "+3",
    "2e2",
    ".5",
    "8.",
    "12.0",
    "16777217",
]
EDGE_CASE_PERIODS = [
    None,
    "0",
    "2024-13",
    "2023-00",
    "2024-7",
    "2023/12",
    "2023-12-01",
    "1999-12",
]
URLS = [
    "https://a.example/x-y",
    "http://a.example/x_y",
    "HTTPS://A.example/",
    "https://b.example:8/?u=http://c.example/é",
    "https://" + "a" * 99 + "/1",
    "https://" + "a" * 99 + "/2",
    "https:///no-host",
    "no-scheme",
    "https://é",
    "https://d.example/news",
]
TEXTS = [
    "# Peak\r\n\r\nHoliday demand peaks in December. Stock early.\r\n",
    "####### seven\n##\ttab\n##  Spaced # \t\r\nCafé CAFÉ 季節 Q4 stock",
    "intro\r# not a line # nor this\n# \n# second",
    "404 NOT found",
    "not  found, with two spaces 🧵",
    " \n",
    "lead-time " * 60,
    "￮",
    "🧵",
]
WIKI_BODIES = [
    "---\ntitle: Peak\nsources:\n  - a_example_x_y.md\n  - d_example_news.md\n- no_scheme.md\n"
    "  - no_scheme.md\nupdated: 2026-01-02\n---\n# Peak\n",
    "--- \r\ntitle:\r\ntitle: second\r\nsources: \t\r\n  -   .md \r\n  - \r\n  - lost.md\r\n"
    "updated: 2026-02-30\r\n---\t",
    "---\ntags:\n  - tag\nsources:\n  - A_example_x_y.md\n  - HTTPS_A_example.md\n\t- tab.md\n---",
    "---\ntitle:\tTabbed\nsources: inline\nsources:\nsources:\n  - late.md\n"
    "updated:2025-12-31\n---\n",
    "---\ntitle: never closed\nsources:\n  - no_scheme.md\n----\n",
    "\n---\ntitle: not first\n---\n",
    "---\n---\ntitle: after\n---\n",
    "---",
    "",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write each input table as two files, adding duplicate rows to tables that allow them."""
    rng = Random(seed)
    non_unique_tables = {
        tables.OBSERVATIONS: _generate_observations(rng),
        tables.PAYLOADS: _payloads(rng),
        tables.TARGETS: [
            {"url": url, "source_name": rng.choice("abB")} for url in URLS[:-1] * 2
        ],
        tables.FETCHES: _generate_fetch_results(rng),
        tables.SCRAPED_PAGES: _generate_page_history(rng),
    }
    unique_tables = {
        tables.AREAS: _make_areas(),
        tables.REQUESTS: _generate_requests(rng),
        tables.WIKI_PAGES: [
            {"wiki_path": f"{n}.md", "body": body} for n, body in enumerate(WIKI_BODIES)
        ],
        tables.QUESTIONS: _make_questions(),
        tables.HTML_PAGES: [
            {"page_id": 1},
            {"page_id": 2, "url": "u", "html": "<h1>cut<p>off <"},
        ],
    }
    tables_with_duplicates = {
        table: rows + rng.choices(rows, k=len(rows) // 8)
        for table, rows in non_unique_tables.items()
    }
    for table, rows in (tables_with_duplicates | unique_tables).items():
        rng.shuffle(rows)
        append_input_file(data_dir, table, rows[::2])
        append_input_file(data_dir, table, rows[1::2])


def _generate_observations(rng: Random) -> list[dict]:
    rows = []
    for area in AREAS:
        for code in rng.sample(CODES[2:] if area == "north" else CODES, 5):
            measures = [("SM", "no"), ("SM", rng.choice(["yes", None])), (None, "no")]
            for measure, adjusted in measures:
                sales = [
                    value * rng.choice([1, 1, 2])
                    for value in SEASONAL_MONTHLY_SALES * 4
                ]
                series_values = rng.choice(
                    [sales] * 4 + [[5] * 48, [0] * 30, [-4] * 13, sales[:11]]
                )
                series_key = {
                    "category_code": code,
                    "data_type_code": measure,
                    "seasonally_adj": adjusted,
                }
                rows += make_monthly_observations(
                    series_values,
                    rng.choice([2018, 2022]),
                    geo_level=area,
                    **series_key,
                )
    rows = [
        row
        for row in rows
        if not (row["geo_level"] == "west" and "2023" in row["time_slot_id"])
    ]
    for row in rng.sample(rows, 90):
        row["cell_value"] = rng.choice(NON_NUMERIC_CELLS + EDGE_CASE_NUMBERS)
    corrections = [
        row
        | {
            "cell_value": rng.choice(NON_NUMERIC_CELLS + EDGE_CASE_NUMBERS),
            "_loaded_at": timestamp_for_day(rng.randint(-1, 1)),
        }
        for row in rng.sample(rows, 150)
    ]
    edge_case_period_rows = [
        row | {"time_slot_id": rng.choice(EDGE_CASE_PERIODS)}
        for row in rng.sample(rows, 90)
    ]
    skewed_key_rows = [
        cell(
            rng.choice([7, 7, 7, 9, "z"]),
            "2023-05",
            _loaded_at=timestamp_for_day(n % 3),
        )
        for n in range(1200)
    ]
    non_numeric_rows = [
        cell("z", period, geo_level="blank") for period in ("2024-01", "2024-12")
    ]
    other_measures = [
        row | {"data_type_code": code}
        for row in rows + corrections + edge_case_period_rows
        if row["data_type_code"] is None
        for code in ("IM", "PCSM")
    ]
    return (
        rows
        + corrections
        + edge_case_period_rows
        + skewed_key_rows
        + non_numeric_rows
        + other_measures
    )


def _payloads(rng: Random) -> list[dict]:
    def generate_record(header: list[str]) -> list:
        choices = {
            "cell_value": ["1", "2", 3, None, "(S)", "Z"],
            "time": ["2024-01", "2024-02", "2024-13", "", None],
            "time_slot_id": ["0", "0", "2023-12", None],
            "seasonally_adj": ["no", "no", "yes", None],
            "category_code": ["448", "448", 77, None],
            "data_type_code": ["SM"],
        }
        fields = [rng.choice(choices.get(name, ["x"])) for name in [*header, "beyond"]]
        return fields[
            : rng.choice([len(header)] * 5 + [0, 2, len(header) - 1, len(header) + 1])
        ]

    def generate_body() -> str | None:
        header = rng.choice(
            [
                HEADER,
                HEADER[::-1],
                HEADER[:-1],
                [*HEADER, "Time", "us"],
                [*HEADER, "cell_value"],
            ]
        )
        valid_json = json.dumps(
            [header, *(generate_record(header) for _ in range(rng.randint(1, 25)))]
        )
        malformed_bodies = [
            None,
            "",
            "[]",
            "[[]]",
            "{}",
            "<p>",
            "[null]",
            '[["a"],5]',
            "[['a'],['b']]",
        ]
        return rng.choice(
            [valid_json] * 14
            + malformed_bodies
            + [valid_json[:-1], valid_json + " x", json.dumps([header])]
        )

    return [
        make_payload(
            payload_id,
            generate_body(),
            rng.choice(["east"] * 5 + ["west", "new", "newer"]),
            fetched_at=timestamp_for_day(rng.randint(0, 9)),
            http_status=rng.choice([200] * 6 + [399, 400, None]),
        )
        for payload_id in range(80)
    ] + [make_payload(80, "[]", "north"), make_payload(81, None, "never")]


def _make_areas() -> list[dict]:
    regions = {
        "US": "Coast",
        "east": "Coast",
        "west": None,
        "north": "Unassigned",
        "idle": "Hills",
    }
    return [
        {"geo_level": area, "area_name": region, "parent_region": region}
        for area, region in regions.items()
    ]


def _generate_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": timestamp_for_day(0),
            "geo_level": rng.choice([*AREAS, "US", "US", "blank", "nowhere", None]),
            "category_codes": rng.choice(
                [None, rng.choices(CODES, k=rng.randint(0, 4))]
            ),
            "year_min": rng.choice([None, None, 1990, 2023]),
            "year_max": rng.choice([None, None, 2022, 2030]),
        }
        for request_id in range(150)
    ]


def _generate_page_history(rng: Random) -> list[dict]:
    urls = rng.choices(URLS[:2] + URLS[3:], k=50) + [URLS[-1]] * 60
    return [
        make_page(
            url,
            rng.choice(TEXTS + TEXTS[:1] * 6),
            rng.randint(0, 30) / 8,
            rng.choice("abB"),
        )
        for url in urls
    ]


def _generate_fetch_results(rng: Random) -> list[dict]:
    return [
        make_fetch_result(
            fetch_id,
            rng.choice(URLS),
            rng.choice([None, "", TEXTS[0], rng.choice(TEXTS)]),
            content=rng.choice([None, "", rng.choice(TEXTS)]),
            error=rng.choice([None, None, None, "", "timeout"]),
            run_date=date(2026, rng.randint(1, 9), 1),
            fetched_at=timestamp_for_day(rng.randint(20, 34) / 8),
        )
        for fetch_id in range(50)
    ]


def _make_questions() -> list[dict]:
    questions = [
        None,
        "",
        "?!",
        "STOCK stock, café",
        "季節 unknown",
        "lead time not found",
        "unknown",
    ]
    return [
        {"question_id": question_id, "question": text}
        for question_id, text in enumerate(questions)
    ]
