"""SQL expressions for parsing numbers. They never raise errors or return NaN or infinity."""

from __future__ import annotations

from tickerstar.functions.text import WHITE_SPACE, is_full_match, strip_chars

_PADDING_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_MARKET_CAP_PATTERN = r"[0-9]{1,6}(?:[.][0-9]{1,3})?[kmbKMB]"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse a string as a double, or return null if it is invalid.

    The regex check runs first because a plain cast also accepts `1d`, `0x1p3`, `NaN` and `inf`.
    The modulo turns an overflow into NaN and leaves other values unchanged. Unlike
    `finite_or_null`, it references the cast only once, so the string is parsed only once.
    """
    parsed = f"nanvl(try_cast({text} AS double) % double('Infinity'), NULL)"
    return f"IF({is_full_match(text, _PADDING_PATTERN + _NUMBER_PATTERN + _PADDING_PATTERN)}, {parsed}, NULL)"


def cap_amount(text: str) -> str:
    """Parse a market cap such as `1.20b` as an exact bigint, or return null if it is invalid."""
    digits = strip_chars(text, WHITE_SPACE + "kmbKMB")
    thousandths = f"CAST(rint(try_cast({digits} AS double) * 1000) AS bigint)"
    suffix = f"lower(substring({strip_chars(text)}, -1))"
    multiplier = f"CASE {suffix} WHEN 'm' THEN 1000 WHEN 'b' THEN 1000000 ELSE 1 END"
    return f"IF({is_full_match(text, _PADDING_PATTERN + _MARKET_CAP_PATTERN + _PADDING_PATTERN)}, {thousandths} * {multiplier}, NULL)"


def log_bucket(number: str, buckets_per_unit: float) -> str:
    """Return a finite number's bucket index on a signed log scale, preserving order."""
    return f"floor(signum({number}) * log1p(abs({number})) * {buckets_per_unit}D)"
