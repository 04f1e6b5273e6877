"""Column expressions used across the library; all run inside Spark's generated code."""
from courtside.functions.numbers import (
    digits_only,
    nan_to_null,
    parse_money,
    round_half_even,
    to_float,
    to_int_part,
)
from courtside.functions.text import (
    encode_position,
    injury_year,
    normalized_name,
    position_group,
    season_label,
    season_suffix,
    strip_team_suffix,
    strip_ws,
    team_code,
)

__all__ = [
    "digits_only", "encode_position", "injury_year", "nan_to_null", "normalized_name",
    "parse_money", "position_group", "round_half_even",
    "season_label", "season_suffix", "strip_team_suffix", "strip_ws", "team_code",
    "to_float", "to_int_part",
]
