"""Normalization of tickers, names and other text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    upper,
    when,
)

from worthline.functions.reuse import built_once

# Matches from the first to the last character that is not Unicode whitespace.
_TRIMMED = r"(?Us)\S(?:.*\S)?"
_API_KEY = r"""(?U)apikey=([^&'"\s]*)"""
_MASK = "***"


@built_once
def clean_text(text: Column | str) -> Column:
    """Trim Unicode whitespace, preserving case and inner spacing. Empty strings become null."""
    text = col(text) if isinstance(text, str) else text
    # Fast path: most text starts and ends in visible ASCII, which is 10x cheaper to check than the regex.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(regexp_substr(text, lit(_TRIMMED)))


@built_once
def clean_code(text: Column | str) -> Column:
    """Trim and uppercase a case-insensitive code, such as a currency or a period."""
    return upper(clean_text(text))


@built_once
def normalize_ticker(symbol: Column | str) -> Column:
    """Normalize a symbol to the provider's format, so that ``' brk.b'`` becomes ``'BRK-B'``."""
    return replace(clean_code(symbol), lit("."), lit("-"))


@built_once
def parse_year(text: Column | str) -> Column:
    """Parse a four-digit year. Labels such as ``FY2021`` or ``2021/22`` return null."""
    return regexp_substr(clean_text(text), lit(r"\A[0-9]{4}\z")).cast("int")


def redact_api_keys(text: Column | str) -> Column:
    """Mask the value of every ``apikey=`` parameter in a URL or a message."""
    return regexp_replace(text, _API_KEY, f"apikey={_MASK}")


def find_exposed_api_keys(text: Column | str) -> Column:
    """Return an array of the exposed API keys that :func:`redact_api_keys` would mask."""
    return F.filter(
        regexp_extract_all(text, lit(_API_KEY)), lambda key: ~key.isin("", _MASK)
    )
