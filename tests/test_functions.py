from datetime import date, datetime

import pytest

from tests.support import make_df
from tickerstar.functions import dates, numbers, text
from tickerstar.functions.sql import null_safe_in, names_where, quoted

PREFIX = "https://example.com/a+b's/"

CASES = {
    "numeral": (
        numbers.parse_double("x"),
        {"1.50": 1.5, "-3": -3.0, " +4\r\n": 4.0, "1e3": 1000.0, ".5": 0.5, "5.": 5.0}
        | dict.fromkeys(
            ["-", ".", "1,234", "5%", "1d", "1f", "1_000", "NaN", "inf", "1e999", ""]
        )
        | dict.fromkeys([" 1", "1 ", "9" * 400, None]),
    ),
    "cap_amount": (
        numbers.cap_amount("x"),
        {
            "1.20b": 1_200_000_000,
            "\t8.115M ": 8_115_000,
            "0.001k": 1,
            "999999.999b": 10**15 - 10**6,
        }
        | dict.fromkeys(["1234567k", "1.2345b", "1.b", "-1m", "12", "1 m", "", None]),
    ),
    "placeholder": (
        text.null_if_placeholder("x"),
        dict.fromkeys(text.NULL_PLACEHOLDERS)
        | {value: value for value in ["-", "None", " NA", "na"]},
    ),
    "code": (
        text.strip_parentheses(text.after_first_space("x")),
        {
            "A (0012)": "0012",
            "AA BB (12)": "BB (12",
            "A ((1)(2))": "1)(2",
            "A ": "",
            "A": None,
        },
    ),
    "image_label": (
        text.image_label("x", PREFIX),
        {
            f"{PREFIX}Yes.png?alt=b.png": "Yes",
            f"x{PREFIX}.png.png": ".png",
            f"{PREFIX}\n.png": "\n",
        }
        | dict.fromkeys(
            [f"{PREFIX}.png", f"{PREFIX}Yes.PNG", f"{PREFIX}Yesxpng", "Yes.png"]
        ),
    ),
    "timestamp": (
        dates.parse_timestamp("x"),
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        }
        | dict.fromkeys(["2023-02-29 00:00:00", "0000-01-01 00:00:00"])
        | dict.fromkeys(["2024", "2024-03-10T02:30:00"])
        | dict.fromkeys(
            ["2024-03-10 02:30:00\n", "2024-03-10 02:30:00.", "2024-03-10 24:00:00"]
        ),
    ),
    "hour_start": (
        dates.hour_start("CAST(x AS timestamp_ntz)"),
        {
            "2024-03-10 02:59:59.999999": datetime(2024, 3, 10, 2),
            "1969-12-31 23:10:00": datetime(1969, 12, 31, 23),
        },
    ),
    "calendar": (
        f"concat_ws(' ', {', '.join(dates.calendar_attributes('date(x)').values())})",
        {
            "2021-06-30": "30 Wednesday June 2 2021",
            "2024-12-01": "1 Sunday December 4 2024",
        },
    ),
    "among": (
        null_safe_in("date(x)", "date", [date(2024, 1, 2), None]),
        {"2024-01-02": True, "2024-01-03": False, None: True},
    ),
    "names_where": (
        names_where({"short": "length(x) < 2", "a": "x LIKE 'a%'"}),
        {"a": ["short", "a"], "ab": ["a"], "bb": [], None: []},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    expr, expected = CASES[name]
    result_df = make_df(spark, "x string", zip(expected)).selectExpr(
        "x", f"{expr} AS y"
    )
    assert {row["x"]: row["y"] for row in result_df.toArrow().to_pylist()} == expected


def test_quoting_preserves_special_characters(spark):
    value = "it's a \\n, a \\' and a\nline"
    assert spark.range(1).selectExpr(quoted(value)).first()[0] == value
