"""Column expressions that turn page text into numbers, and numpy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.text import _col, strip_ws

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A plain decimal with an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _cast_if(c: Column | str, pattern: str, kind: str) -> Column:
    return F.when(_col(c).rlike(pattern), _col(c).try_cast(kind))


def to_int_part(c: Column | str) -> Column:
    """Integer part of a plain decimal after stripping white space, else NULL.

    ' 12 ' -> 12, '12.7' -> 12, '-3.9' -> -3, '.5' -> 0; '--', '', '1,234',
    '1e2' and values outside the int range give NULL.
    """
    s = strip_ws(c)
    sign = F.regexp_extract(s, r"^([+-]?)", 1)
    digits = F.regexp_extract(s, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    # Most texts are bare digits; only the others are taken apart.
    return F.coalesce(_cast_if(c, r"^[0-9]+$", "int"), F.when(s.rlike(PLAIN_DECIMAL), whole.try_cast("int")))


def to_float(c: Column | str) -> Column:
    """A 32-bit float from a plain number after stripping white space, else NULL."""
    s = strip_ws(c)
    return F.coalesce(_cast_if(c, r"^[0-9]+([.][0-9]+)?$", "float"), F.when(s.rlike(PLAIN_NUMBER), s.try_cast("float")))


def parse_money(c: Column | str) -> Column:
    """'$45,780,966' -> 45780966.

    Strip white space, drop one leading '$' if present, remove every comma; if
    1 to 18 ASCII digits remain, that integer, else NULL ('n/a', 'TBD', '$--').
    """
    s = strip_ws(c)
    s = F.regexp_replace(s, r"^\$", "")
    s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(r"^[0-9]{1,18}$"), s.cast("bigint"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round like numpy: scale, round half to even, unscale, all in double."""
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def digits_only(c: Column | str) -> Column:
    """Integer value of a text made only of ASCII digits (at most 18), else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,18}$"), c.cast("bigint"))
