"""Column expressions that read attributes out of free-text names.

All are built-in Spark expressions (regular expressions, splits, safe casts),
so they run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size tokens: a weight is whitespace, digits, any run of K/k, 'g', whitespace;
# pieces are whitespace, digits, 'p', whitespace. The surrounding whitespace
# is part of the pattern, so a token at the very start or end never matches.
WEIGHT_PATTERN = r"\s(\d+)([Kk]*g)\s"
PIECES_PATTERN = r"\s(\d+)p\s"


def normalize_units(name: Column) -> Column:
    """Every 'ml' becomes 'g' (case-sensitive, also inside words)."""
    return F.replace(name, F.lit("ml"), F.lit("g"))


def parse_weight(name: Column) -> Column:
    """Grams from the first weight token; x1000 only when the unit is exactly 'Kg' or 'kg'.

    Null when the name has no weight token. '2kkg' gives 2, 'KG' and '1.5kg'
    never match.
    """
    digits = F.regexp_extract(name, WEIGHT_PATTERN, 1)
    unit = F.regexp_extract(name, WEIGHT_PATTERN, 2)
    grams = F.nullif(digits, F.lit("")).try_cast("double")
    return F.when(unit.isin("Kg", "kg"), grams * 1000.0).otherwise(grams)


def parse_pieces(name: Column) -> Column:
    """Piece count from the first pieces token, null when there is none."""
    digits = F.regexp_extract(name, PIECES_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def name_tokens(name: Column) -> Column:
    """Whitespace-separated tokens, ignoring leading, trailing and repeated white space."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def parse_brand(name: Column) -> Column:
    """Second-to-last token of the name; null for names of fewer than two tokens."""
    tokens = name_tokens(name)
    return F.when(F.size(tokens) >= 2, F.element_at(tokens, -2))


def parse_town_id(town: Column) -> Column:
    """First token of a town label as a base-10 integer; null when it is not one."""
    first = F.regexp_extract(town, r"^\s*(\S+)", 1)
    return F.when(first.rlike(r"^[+-]?[0-9]+$"), first.try_cast("int"))
