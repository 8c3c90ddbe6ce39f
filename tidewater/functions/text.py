"""Text expressions: shortening, error signatures and email normal forms.

Lengths are Unicode code points (Spark's ``char_length``). "White space" means the Unicode
White_Space set, spelled out as one character class so that every engine reads it the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that a shortened message keeps.
MESSAGE_LIMIT = 140

# Unicode White_Space: tab, line feed, vertical tab, form feed, carriage return, next line,
# and every space separator (category Z).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def strip_white(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def shorten(c: Column, limit: int = MESSAGE_LIMIT, marker: str = "...") -> Column:
    """Keep text up to ``limit`` code points; longer text keeps its first ``limit`` plus ``marker``."""
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(marker))).otherwise(c)


def error_signature(error: Column) -> Column:
    """Normalised signature of an error text.

    Takes the last line (split at line feeds) that is not blank, trims it, turns each run of ASCII
    digits into ``#`` and each run of white space into one space. Null when no line qualifies.
    """
    lines = F.split(error, "\n", -1)
    filled = F.filter(lines, lambda line: strip_white(line) != F.lit(""))
    last = F.try_element_at(filled, F.lit(-1))
    digits = F.regexp_replace(strip_white(last), "[0-9]+", "#")
    return F.regexp_replace(digits, f"{WHITE_SPACE}+", " ")


def email_normal_form(email: Column) -> Column:
    """An email with surrounding white space removed and Unicode lower case applied."""
    return F.lower(strip_white(email))
