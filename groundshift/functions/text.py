"""Text column helpers: UTF-8 decoding, empty-as-missing and leading-number extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent, as a browser's parseFloat reads it.
LEADING_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole decimal integer with optional surrounding spaces.
WHOLE_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def utf8(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def nonempty(c: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.nullif(c, F.lit(""))


def or_default(c: Column, default: str) -> Column:
    """The value, or ``default`` when it is NULL or empty."""
    return F.coalesce(nonempty(c), F.lit(default))


def leading_number(text: Column) -> Column:
    """The longest leading decimal number of ``text`` as a double ('12abc' gives 12, 'n/a' gives NULL)."""
    token = F.regexp_extract(text, LEADING_NUMBER, 0)
    return F.when(token != "", token.try_cast("double"))


def whole_integer(text: Column) -> Column:
    """``text`` as an int when it is a whole decimal integer (spaces allowed), else NULL."""
    return F.when(text.rlike(WHOLE_INTEGER), F.trim(text).try_cast("int"))


def is_finite(x: Column) -> Column:
    """True for a finite double; NULL input gives NULL, NaN and infinities give false."""
    return F.abs(x) < F.lit(float("inf"))


# Decimal text of a number, without the type suffixes and hexadecimal forms that a cast would accept.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NOT_FINITE = r"^\s*[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"


def number(text: Column, finite: bool = False) -> Column:
    """Text as a double; NULL when it is not a number. ``nan`` and ``inf`` count unless ``finite``."""
    accepted = text.rlike(NUMBER) if finite else text.rlike(NUMBER) | text.rlike(NOT_FINITE)
    return F.when(accepted, F.trim(text).try_cast("double"))


# The bare tokens NaN and Infinity are read as numbers.
JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def json_object(text: Column) -> Column:
    """The top-level fields of a JSON object as texts, or NULL if the text is not exactly one object.

    Followed by an end mark that only this text has, it must read as an array of the object and the mark. That rejects
    truncated text, other JSON values and trailing content, brackets included.
    """
    end = F.md5(text.cast("binary"))
    marked = F.concat(F.lit("["), text, F.lit(',{"end":"'), end, F.lit('"}]'))
    as_list = F.from_json(marked, "array<map<string,string>>", JSON_OPTIONS)
    return F.when((F.size(as_list) == 2) & (F.get(as_list, 1)["end"] == end), F.get(as_list, 0))
