"""Phone-number and phone-type parsing as built-in column expressions.

All functions return ``Column`` expressions that run inside whole-stage
codegen; no Python runs per row.

Rules
-----
* Extension: ``ext``, ``ext.`` or ``x`` (any case), then digits, with optional
  spaces, at the very end of the text.
* Dialable digits: drop that extension, then every non-digit.
* E.164: the digits are 10, or 11 starting with 1, and the area code and the
  exchange each start with 2-9. The result is ``+1`` and the 10 digits. No
  missing digit (such as an area code) is ever guessed.
* Textable type: the type trimmed, inner white space collapsed to one space
  and upper-cased is CELL, MOBILE or CELL PHONE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.functions.text import collapse_ws, trim_ws

# Trailing extension marker and digits (Java regular expression).
EXTENSION_PATTERN = r"(?i)\s*(?:ext\.?|x)\s*([0-9]+)\s*$"
# Ten-digit North American number, optionally after a leading 1.
NANP_PATTERN = r"^1?([2-9][0-9]{2}[2-9][0-9]{6})$"

# Phone types the reminder query accepts, compared exactly.
STRICT_TYPES = ("CELL", "MOBILE")
# Canonical phone types that can receive a text message.
TEXTABLE_TYPES = ("CELL", "MOBILE", "CELL PHONE")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def phone_extension(number: Column | str) -> Column:
    """Digits of a trailing extension, or NULL."""
    ext = F.regexp_extract(_c(number), EXTENSION_PATTERN, 1)
    return F.when(ext != "", ext)


def dialable_digits(number: Column | str, strip_extension: bool = True) -> Column:
    """The digits left after removing a trailing extension and every non-digit."""
    n = _c(number)
    if strip_extension:
        n = F.regexp_replace(n, EXTENSION_PATTERN, "")
    return F.regexp_replace(n, r"[^0-9]", "")


def e164_from_digits(digits: Column) -> Column:
    """``+1`` and ten digits when ``digits`` is a valid NANP number, else NULL."""
    core = F.regexp_extract(digits, NANP_PATTERN, 1)
    return F.when(core != "", F.concat(F.lit("+1"), core))


def phone_e164(number: Column | str, strip_extension: bool = True) -> Column:
    """Dialable E.164 form of a typed phone number, or NULL."""
    return e164_from_digits(dialable_digits(number, strip_extension))


def phone_status(number: Column | str) -> Column:
    """First of empty, placeholder, truncated, invalid, valid."""
    n = _c(number)
    digits = dialable_digits(n)
    return (
        F.when(n.isNull() | (trim_ws(n) == ""), F.lit("empty"))
        .when(~n.rlike("[0-9]"), F.lit("placeholder"))
        .when(F.length(digits) < 10, F.lit("truncated"))
        .when(e164_from_digits(digits).isNull(), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )


def canonical_phone_type(phone_type: Column | str) -> Column:
    """Trimmed, inner-space-collapsed, upper-cased phone type."""
    return F.upper(collapse_ws(_c(phone_type)))


def is_textable(phone_type: Column | str) -> Column:
    return canonical_phone_type(phone_type).isin(*TEXTABLE_TYPES)


def is_strict_type(phone_type: Column | str) -> Column:
    """The reminder query's exact, case-sensitive type test."""
    return _c(phone_type).isin(*STRICT_TYPES)


def area_code(e164: Column | str) -> Column:
    """Characters 3 to 5 of a ``+1`` and ten-digit number, else 'other'."""
    n = _c(e164)
    return F.when(n.rlike(r"^\+1[0-9]{10}$"), F.substring(n, 3, 3)).otherwise(F.lit("other"))
