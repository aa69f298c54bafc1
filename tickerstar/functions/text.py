"""SQL expressions for cleansing and parsing scraped text."""

from __future__ import annotations

import re

from tickerstar.functions.sql import comma_join, quoted

# Missing-value markers written by spreadsheet and CSV tools.
NULL_PLACEHOLDERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
WHITE_SPACE = " \t\r\n"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    anchored_pattern = quoted(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def is_placeholder(text: str) -> str:
    """Check whether the string exactly matches a null placeholder, including case and whitespace."""
    return f"({text} IN ({comma_join(map(quoted, NULL_PLACEHOLDERS))}))"


def null_if_placeholder(text: str) -> str:
    """Replace placeholder strings with null."""
    return f"IF({is_placeholder(text)}, NULL, {text})"


def strip_chars(text: str, characters: str = WHITE_SPACE) -> str:
    """Trim the given characters from both ends of the string."""
    return f"btrim({text}, {quoted(characters)})"


def before_first_space(text: str) -> str:
    """Return the text before the first space, e.g. `VELKA` for `VELKA (0012)`."""
    return f"substring_index({text}, ' ', 1)"


def after_first_space(text: str) -> str:
    """Return the text after the first space (null if none), e.g. `(0012)` for `VELKA (0012)`."""
    return f"get(split({text}, ' ', 2), 1)"


def strip_parentheses(text: str) -> str:
    """Trim leading and trailing parentheses, keeping inner ones."""
    return strip_chars(text, "()")


def image_label(url: str, prefix: str) -> str:
    """Extract the shortest non-empty text between `prefix` and `.png`, or null if there is none."""
    pattern = quoted(rf"(?s){re.escape(prefix)}(.+?)\.png")
    return f"get(regexp_extract_all({url}, {pattern}, 1), 0)"


def ascii_upper(text: str) -> str:
    """Uppercase only a-z, so letters such as sharp s and dotless i are never mapped to ASCII."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )
