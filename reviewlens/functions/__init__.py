"""Column expressions shared by every loader and analysis."""

from reviewlens.functions.columns import (
    DEFAULT_INVALID,
    INVALID_ID,
    first_word,
    is_valid_id,
    month_name,
    n_tokens,
    norm_city,
    parse_int,
    parse_date,
    parse_mdy_date,
    parse_mdy_date_lenient,
    parse_stars,
    tokens,
)

__all__ = [
    "DEFAULT_INVALID",
    "INVALID_ID",
    "first_word",
    "is_valid_id",
    "month_name",
    "n_tokens",
    "norm_city",
    "parse_int",
    "parse_date",
    "parse_mdy_date",
    "parse_mdy_date_lenient",
    "parse_stars",
    "tokens",
]
