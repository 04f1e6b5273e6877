"""Column expressions over text: labels, names, positions, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.columns import POSITIONS

# Python's str.strip() removes every character for which str.isspace() holds.
# With Unicode classes on, Java's \s covers all of them except the four
# information separators U+001C..U+001F, which are added explicitly.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove all Unicode white space (tabs, newlines, no-break spaces too) at both ends."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def season_label(c: Column | str) -> Column:
    """'2021-22 Regular Season' -> 'Season_Regular_2021_22'.

    Split on each single space (runs of spaces give empty parts), reverse the
    parts, join them with '_' and turn every '-' into '_'.
    """
    parts = F.split(_col(c), " ", -1)
    return F.translate(F.array_join(F.reverse(parts), "_"), "-", "_")


def strip_team_suffix(c: Column | str) -> Column:
    """Drop the last space-separated token: 'A B Jr. XYZ' -> 'A B Jr.', 'Solo' -> ''."""
    parts = F.split(_col(c), " ", -1)
    return F.array_join(F.slice(parts, 1, F.size(parts) - 1), " ")


def team_code(c: Column | str) -> Column:
    """The last space-separated token of a stored stats name."""
    return F.element_at(F.split(_col(c), " ", -1), -1)


def encode_position(c: Column | str) -> Column:
    """PG SG SF PF C G F -> 1..7 by exact match; anything else (NULL too) -> NULL."""
    c = _col(c)
    expr = None
    for code, pos in enumerate(POSITIONS, start=1):
        expr = (F.when(c == pos, F.lit(code)) if expr is None
                else expr.when(c == pos, F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int"))


def position_group(c: Column | str) -> Column:
    """Keep a position that is exactly one of the seven codes; everything else is 'other'."""
    c = _col(c)
    return F.when(c.isin(*POSITIONS), c).otherwise(F.lit("other"))


def season_suffix(c: Column | str, width: int = 7) -> Column:
    """Last ``width`` characters of a season label: 'Season_Regular_2021_22' -> '2021_22'."""
    return F.right(_col(c), F.lit(width))


def injury_year(c: Column | str, width: int = 3) -> Column:
    """Last three characters of the injury date text ('Jan 5, 2019' -> '019'); not a date parse."""
    return F.right(_col(c), F.lit(width))


def normalized_name(c: Column | str) -> Column:
    """Case-folded, trimmed name with inner white space collapsed to one space, for matching."""
    return F.lower(F.regexp_replace(strip_ws(c), r"(?U)\s+", " "))


def contains_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(_col(c)).contains(needle.lower())
