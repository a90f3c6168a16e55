"""Scalar column functions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (or Spark's interpreted higher-order functions) on the JVM and
never call Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlewise.params import MINUTE_MS


MILLIS_PER_DAY = 86_400_000

# Standard JSON only.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# What a number looks like. A cast alone also takes suffixes such as "1.5d".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: str | Column, strict: bool = True) -> Column:
    """Price text to double. Null stays null.

    With ``strict`` text that is not a number fails the job, whatever the
    session's ANSI setting; without it such text becomes null.
    """
    c = _col(c)
    value = F.when(c.cast("string").rlike(NUMBER), c.try_cast("double"))
    if not strict:
        return value
    return F.when(c.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("not a number: "), c))).otherwise(value)


def event_date(ms: str | Column) -> Column:
    """UTC date of epoch milliseconds, whatever the session's time zone; null outside the years 1 to 9999."""
    days = F.floor(_col(ms) / MILLIS_PER_DAY)
    return F.date_from_unix_date(F.when(days.between(-719162, 2932896), days.try_cast("int")))


def from_epoch_ms(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def from_epoch_s(c: str | Column) -> Column:
    """Floating epoch seconds to a timestamp (microsecond precision)."""
    return F.timestamp_micros((_col(c) * 1_000_000).cast("long"))


def floor_time(c: str | Column, width_ms: int = MINUTE_MS) -> Column:
    """Floor epoch milliseconds to a multiple of ``width_ms``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(width_ms).cast("long"))


def bucket_from_epoch_ms(c: str | Column, width_ms: int = MINUTE_MS) -> Column:
    """Minute bucket of an epoch-millisecond time, as epoch milliseconds."""
    return floor_time(c, width_ms)


def bucket_from_epoch_s(c: str | Column, width_ms: int = MINUTE_MS) -> Column:
    """Bucket of floating epoch seconds, as epoch milliseconds.

    Computed as ``floor(s / width_s) * width_ms`` so that it does not depend
    on the session time zone.
    """
    width_s = width_ms / 1000.0
    return (F.floor(_col(c) / F.lit(width_s)) * F.lit(width_ms)).cast("long")


def lookback_bounds(as_of_ms: int, hours: float) -> tuple[int, int]:
    """Exclusive lower and upper bounds, in epoch ms, of a look-back range."""
    lo = int(as_of_ms - hours * 3_600_000)
    return lo, int(as_of_ms)


def comment_text(title: str | Column = "submission_title", body: str | Column = "body") -> Column:
    """Thread title, one space, body; a null side is left out."""
    return F.concat_ws(" ", _col(title), _col(body))


def keyword_pattern(keywords: Iterable[str]) -> str:
    """Java regex matching any keyword anywhere, ignoring the case of ASCII letters only.

    Each ASCII letter becomes a two-letter class, so full-width or other
    non-ASCII look-alikes never match, whatever the regex engine's case rules.
    """
    parts = []
    for word in keywords:
        out = []
        for ch in word:
            if ch.isascii() and ch.isalpha():
                out.append(f"[{ch.lower()}{ch.upper()}]")
            elif ch.isascii() and ch.isalnum():
                out.append(ch)
            else:
                out.append(re.escape(ch))
        parts.append("".join(out))
    if not parts:
        raise ValueError("at least one keyword is needed")
    return "|".join(parts)


def mentions(c: str | Column, keywords: Iterable[str]) -> Column:
    """True when the text contains a keyword; false for a null text."""
    return F.coalesce(_col(c).rlike(keyword_pattern(keywords)), F.lit(False))


def encode_json(*cols: str | Column) -> Column:
    """A record as UTF-8 JSON bytes, writing nulls as JSON null."""
    return F.encode(
        F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"}), "UTF-8")


def decode_value(c: str | Column = "value") -> Column:
    """Message bytes to text."""
    return _col(c).cast("string")


def parse_json(c: str | Column, schema) -> Column:
    """Permissive JSON parse: a bad field is null, text that isn't one JSON object gives null.

    The parser stops after the first value, so the text is read as the first of
    two entries of an array. Anything before or after the object is an error there.
    Both uses of the entries are always evaluated, so that Spark parses a text once for both.
    """
    entries = F.from_json(F.concat(F.lit("["), _col(c), F.lit(",{}]")), ArrayType(schema), STRICT_JSON)
    return F.get(entries, F.when(F.size(entries) == 2, 0))


def only_entry(entries: Column) -> Column:
    """The entry of an array that has exactly one, else null."""
    return F.when(F.size(entries) == 1, F.get(entries, 0))


def candle_direction(o: str | Column = "o", c: str | Column = "c") -> Column:
    """'up' when the close is above the open, 'down' below, else 'unchanged'."""
    o, c = _col(o), _col(c)
    return (F.when(c > o, F.lit("up")).when(c < o, F.lit("down")).otherwise(F.lit("unchanged")))


def plain_number_text(c: str | Column) -> Column:
    """A double as plain decimal text: no exponent and no trailing '.0'.

    Spark writes a double as the short decimal that reads back as the same
    value, switching to scientific notation for very small or large values;
    this moves the decimal point back into place.
    """
    s = _col(c).cast("string")
    sci = s.contains("E")
    neg = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    int_part = F.split(mant, r"\.").getItem(0)
    frac_part = F.coalesce(F.split(mant, r"\.").getItem(1), F.lit(""))
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exp  # digits before the decimal point
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), point - n))
    middle = F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                      F.substring(digits, point + 1, n))
    shifted = F.when(point <= 0, small).when(point >= n, large).otherwise(middle)
    plain = F.when(sci, F.concat(neg, shifted)).otherwise(s)
    return F.regexp_replace(plain, r"\.0$", "")


def shift_append(window: str | Column, row: Column) -> Column:
    """Drop the oldest pair of a flattened window and append a new pair."""
    w = _col(window)
    return F.concat(F.slice(w, 3, F.size(w) - 2), row)
