"""Native column expressions.

Each helper returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid table or column name: a letter or underscore, then up to 63 ASCII
# letters, digits or underscores; \z so a trailing newline is not accepted.
IDENTIFIER_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]{0,63}\z"

# Integer part of a number written as text the way a non-ANSI cast accepts it:
# optional spaces, sign, digits, an optional '.' fraction, optional spaces.
LENIENT_INT_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Key of the element that follows a JSON value while it is checked.
END_MARK = "_end_of_text"

# Surrounding whitespace as Python's str.strip() removes it, no-break spaces
# included (Spark's trim only removes spaces).
SPACE_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c: Column | str) -> Column:
    """Text after the last '/' of an object key."""
    return F.substring_index(_col(c), "/", -1)


def strip_quotes(c: Column | str) -> Column:
    """Remove every leading and trailing double quote (etags)."""
    return F.regexp_replace(_col(c), r'^"+|"+$', "")


def strip_space(c: Column | str) -> Column:
    """Remove all surrounding whitespace, tabs and newlines included."""
    return F.regexp_replace(_col(c), SPACE_EDGES, "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_value(text: Column | str, value_type: str, allow_nan: bool = True) -> Column:
    """The one JSON value that the whole text holds, as ``value_type``; NULL for anything else.

    Spark's own parser also takes single-quoted text and ignores what follows
    the first value. As the first element of an array that ends in a known
    mark, such text becomes an error, or moves the mark. Of equal keys in a
    map the last one counts. NaN and Infinity, which many writers emit, are
    numbers unless ``allow_nan`` is false.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": str(allow_nan).lower()}
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',{{"{END_MARK}":0}}]')), f"array<{value_type}>", strict)
    is_map = value_type.startswith("map<")

    def whole(found: Column) -> Column:
        last = F.get(found, F.lit(1))
        marked = F.map_contains_key(last, END_MARK) if is_map else F.try_variant_get(last, f"$.{END_MARK}", "int").isNotNull()
        return F.when((F.size(found) == 2) & marked, F.get(found, F.lit(0)))

    def last_of_each(entries: Column) -> Column:
        return F.map_from_entries(F.filter(entries, lambda x, i: ~F.exists(
            F.slice(entries, i + 2, F.size(entries)), lambda y: y["key"] == x["key"])))

    value = once(values, whole)
    return once(F.map_entries(value), last_of_each) if is_map else value


def lenient_int(c: Column | str) -> Column:
    """Integer value of text such as '41.9', ' 30 ', '+25'; NULL otherwise.

    Matches a non-ANSI cast of text to an integer: the fraction is truncated,
    exponents and words are NULL, and values out of the int range are NULL.
    """
    digits = F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1)
    return F.when(_col(c).rlike(LENIENT_INT_PATTERN), digits.try_cast("int"))


def is_identifier(c: Column | str) -> Column:
    """Whether the text is a valid identifier (ASCII, 1 to 64 characters)."""
    return _col(c).rlike(IDENTIFIER_PATTERN)


def glob_to_regex(pattern: str) -> str:
    """Translate a glob with '*' and '?' into an anchored Java regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if ch.isascii() and not ch.isalnum() else ch)
    return "(?s)^" + "".join(out) + r"\z"


def epoch_period_start(ts: Column | str, period_s: int | Column) -> Column:
    """Start of the epoch-aligned, half-open period [start, start + period)."""
    micros = F.unix_micros(_col(ts))
    step = (period_s if isinstance(period_s, Column) else F.lit(period_s)).cast("long") * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, step))


def ts_lit(value) -> Column:
    """A timestamp literal for an ``as_of`` parameter, read as UTC."""
    from cargobay.session import to_utc

    return F.lit(to_utc(value))
