"""Generators for small edge-case tables. All names, pages and corrupted text are synthetic.

The data is skewed: one stock and one URL account for about a third of the rows. Keys are sparse
and include negative values.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from html import escape

from tickerstar import model

IMAGES = "https://listings.example/images/"
NAN, INF = float("nan"), float("inf")

CODES = ["0012", "12", "5235SS", "PR (0012", "", "NA", "a", "￠", "\U0001f331", None]
CODES += [f"{number:04}" for number in range(100, 118)]
NAMES = [
    "ALPHA BERHAD",
    "Alpha  Berhad.",
    'SAY "HI", INC',
    "TWO\r\nLINES",
    "A\\B",
    "星岚",
    "N/A",
    "",
]
NAMES += [" PADDED ", "LONG " * 900, "STRAßE HOLDINGS", "ALPHA BERHADS", None]
MARKETS = ["MAIN", "MAIN", "MAIN", "Main ", "ACE", "N/A", "", None]
LABELS = ["Yes", "Yes", "No", " yes", "YEſ", "nan", "Review", None]
SECTORS = ["Energy"] * 8 + ["ENERGY", "Media, Telecoms", "Farming", "-", "#N/A", None]
CAPS = [
    "1.20b",
    "1200.0m",
    "350.5m",
    "7K",
    " 0.001k\t",
    "0m",
    "999999.999B",
    "1.2345b",
    " ",
    "",
]
CAPS += [None]
NUMBERS = [
    "1.50",
    "1.5",
    "3",
    "0.75",
    " +4 ",
    ".5",
    "5.",
    "1e1",
    "-0",
    "0",
    "-3.2",
    "12.25",
    "6",
]
NUMBERS += [
    "-",
    "1,234",
    "5%",
    "1d",
    "0x1p3",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "\x0b1",
    "١",
]
NUMBERS += ["", None]
DOUBLES = [
    1.5,
    1.5,
    1.5,
    3.0,
    0.75,
    4.0,
    5.0,
    10.0,
    12.25,
    900.0,
    0.0,
    -0.0,
    -3.2,
    NAN,
    INF,
    None,
]
DAYS = [date(2022, 12, 31), date(2023, 3, 11), date(2023, 3, 12)]
DAYS += [date(2024, 2, 24) + timedelta(days) for days in range(16)]
# On two of these dates, 02:30 falls in a daylight saving time gap in some time zones.
TIMES = [
    time(0),
    time(2, 30),
    time(3),
    time(3, 30, 0, 1),
    time(9, 15),
    time(23, 59, 59, 999999),
]


def render_listing_row(record):
    """Render a record as an HTML table row in the site's standard layout."""
    name, short_name, code, market, label, sector, *cells = (
        escape(value or "") for value in record
    )
    return (
        f'<tr><td><a href="#quote">{short_name} ({code})</a>'
        f"<span>{market}</span><br><h3>{name}</h3></td>"
        f'<td><img src="{IMAGES}{label}.png"></td><td><h3>{sector}</h3></td>'
        + "".join(f"<td>{cell}</td>" for cell in cells)
        + "</tr>"
    )


def render_listing_page(*rows):
    header = "<tr><th>Company</th></tr>"
    table = f"<table>{header}{''.join(rows)}</table>"
    return f'<html><body><div id="companyInfo">{table}</div></body></html>'


def make_date_member(key, day):
    return (key, day, day.day, f"{day:%A}", f"{day:%B}", (day.month + 2) // 3, day.year)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def generate_keys(count):
        return sorted(
            rng.sample(range(-50, 3 * count), count - 3) + [1 << 20, 1 << 40, 1 << 60]
        )

    def generate_timestamp(days=DAYS):
        return (
            None
            if rng.random() < 0.04
            else datetime.combine(choice(days), choice(TIMES))
        )

    companies = [
        (choice(NAMES), choice(["AB", "NA", None]), code) for code in CODES + CODES[:8]
    ]
    companies += [(None, None, None), ("FEATURED BERHAD", "FEAT", "0007")]

    def generate_record():
        company = companies[-1] if rng.random() < 0.33 else choice(companies)
        measures = [choice(CAPS)]
        measures += [
            choice(NUMBERS[:13] if rng.random() < 0.7 else NUMBERS) for _ in range(4)
        ]
        if rng.random() < 0.05:
            measures = ["\n ", *measures[:4]]
        return (*company, choice(MARKETS), choice(LABELS), choice(SECTORS), *measures)

    dim_companies = companies[3:] + companies[5:8]
    dimensions = {
        model.COMPANY: [
            (key, *member)
            for key, member in zip(generate_keys(len(dim_companies)), dim_companies)
        ],
        model.MARKET: [(4, "MAIN"), (2, "MAIN"), (7, "N/A"), (9, "Main ")]
        + [(8, None)] * (seed % 2),
        model.SHARIAH: [(0, "Yes"), (1, "No"), (3, " yes"), (5, "YEſ"), (6, "Unknown")],
        model.SECTOR: [
            (1, "Energy"),
            (2, "ENERGY"),
            (3, "Farming"),
            (5, "Energy"),
            (8, "Unknown"),
        ],
        model.DATE: [
            make_date_member(90 - 3 * i, day)
            for i, day in enumerate(DAYS[:-2] + DAYS[4:7])
        ],
    }
    hot_company_key = next(
        key for key, *member in dimensions[model.COMPANY] if member[2] == "0007"
    )

    def generate_fact(fact_id):
        company_key, market_key, shariah_key, sector_key, date_key = (
            choice([None, 777]) if rng.random() < 0.06 else choice(members)[0]
            for members in dimensions.values()
        )
        company_key = hot_company_key if rng.random() < 0.33 else company_key
        sector_key = 1 if rng.random() < 0.5 else sector_key
        price = (
            2.0 if company_key == dimensions[model.COMPANY][9][0] else choice(DOUBLES)
        )
        measures = (
            choice(CAPS),
            price,
            *(choice(DOUBLES[:10] + DOUBLES) for _ in range(3)),
        )
        return (
            fact_id,
            company_key,
            market_key,
            shariah_key,
            sector_key,
            *measures,
            date_key,
        )

    facts = [generate_fact(fact_id) for fact_id in generate_keys(1500)]
    facts += [(5000 + i, *row[1:]) for i, row in enumerate(facts[:20])]

    def fact_to_staging_row(fact):
        """Denormalize a fact into an equivalent staging row."""
        company, market, label, sector, day = (
            next(
                (member[1:] for member in members if member[0] == key),
                (None, None, None),
            )
            for members, key in zip(dimensions.values(), (*fact[1:5], fact[-1]))
        )
        measures = (fact[5], *map(str, fact[6:10]))
        timestamp = day[0] and datetime.combine(day[0], choice(TIMES))
        return (*company, market[0], label[0], sector[0], *measures, timestamp)

    staging_rows = [
        (*generate_record(), generate_timestamp(DAYS[2:])) for _ in range(600)
    ]
    staging_rows += map(fact_to_staging_row, facts[:200])
    staging_rows += staging_rows[:60]
    delays = [timedelta(days) for days in (0, 0, 0, 1, 9)]
    staging_rows.sort(
        key=lambda row: (row[-1] or datetime(2024, 3, 1)) + choice(delays)
    )

    pending_facts = [
        generate_fact(choice([None, facts[0][0], *range(7000, 7100)]))
        for _ in range(120)
    ]
    return {
        **dimensions,
        model.FACT: rng.sample(facts, len(facts)),
        model.STAGING: [
            (key, *row)
            for key, row in zip(generate_keys(len(staging_rows)), staging_rows)
        ][::-1],
        model.PAGES: [
            (
                key,
                f"/listings/{choice('aaaAbcdefg')}",
                _generate_page(rng, generate_record),
                generate_timestamp(DAYS[-6:]),
            )
            for key in generate_keys(120)
        ],
        model.HANDOFF_FILES: [
            (key, _generate_csv_file(rng, generate_record, generate_timestamp))
            for key in generate_keys(30)
        ],
        model.PENDING_FACTS: pending_facts + pending_facts[:10],
        model.PENDING_MEMBERS: [
            {"table_name": "dim_market", "market_key": 777, "marketname": "NEW"},
            {"table_name": "dim_market", "market_key": 777},
            {"table_name": "dim_sector", "sector_key": 1},
            {"table_name": "dim_shariah", "shariah": "Exempt", "sector_key": 777},
            {"table_name": "dim_date", "date_key": 500, "day": 1},
            {"table_name": "dim_company", "shariah_key": 777},
        ],
    }


def _generate_page(rng, generate_record):
    html = render_listing_page(
        *(render_listing_row(generate_record()) for _ in range(rng.randrange(8)))
    )
    corruptions = [
        lambda: None,
        lambda: "",
        lambda: "<h1>Try again later</h1>",
        lambda: "<h1>Try again later</h1>",
        lambda: html[: rng.randrange(len(html))],
        lambda: html.replace("</td>", "").replace("</tr>", ""),
        lambda: html.replace("<table>", "<table><tbody>").replace("<t", "<T"),
        lambda: html.replace("<td><a", "<td> <a", 1).replace(".png", ".gif", 1),
        lambda: f"﻿<!-- {html} --><script>'{html}'</script>\r\n{html}",
    ]
    return rng.choice(corruptions)() if rng.random() < 0.7 else html


def _generate_csv_file(rng, generate_record, generate_timestamp):
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(["", *model.STAGING.columns])
    edge_case_timestamps = [
        "2023-02-30 10:00:00",
        "2023-06-01T10:00:00",
        "2023-06-01 24:00:00",
        "2023-06-01",
    ]
    edge_case_timestamps += [
        "2023-06-01 10:00:00.5",
        "2023-06-01 10:00:00.1234567",
        "2023-06-01 10:00:60",
    ]
    for index in range(rng.choice([0, 3, 12, 20])):
        record_id = (
            rng.choice(["", "-1", "1.0", "9" * 19, "007"])
            if rng.random() < 0.15
            else index
        )
        fields = [index, record_id, *generate_record()]
        fields.append(
            rng.choice(edge_case_timestamps)
            if rng.random() < 0.2
            else generate_timestamp()
        )
        writer.writerow(rng.choice([fields] * 10 + [fields[:-1], [*fields, ""], [" "]]))
    content = rng.choice(["", "", "\n"]) + buffer.getvalue()
    return content[: rng.choice([0, rng.randrange(len(content)), *[len(content)] * 4])]
