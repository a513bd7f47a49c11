"""Text matching with the relational queries' rules.

The relational queries compare with ``LIKE``, which in their SQL dialect folds
ASCII letters only: ``'KA JOYEL'`` matches ``'%Joy%'`` while accented letters,
spaces and punctuation must match exactly.  Spark's ``lower``/``ilike`` fold all
of Unicode, so these helpers fold with ``translate`` over A-Z alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def ascii_fold(col: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z and leave every other character as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def _fold_literal(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def ascii_ci_contains(col: Column | str, pattern: str) -> Column:
    """``col LIKE '%pattern%'`` with ASCII-only case folding (null stays null)."""
    return ascii_fold(col).contains(F.lit(_fold_literal(pattern)))


def ascii_ci_endswith(col: Column | str, suffix: str) -> Column:
    """``col LIKE '%suffix'`` with ASCII-only case folding (null stays null)."""
    return ascii_fold(col).endswith(F.lit(_fold_literal(suffix)))


def matches(col: Column | str, regex: str) -> Column:
    """Whether ``regex`` matches somewhere in the text; its ``.`` matches any character, line breaks too."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"(?s){regex}")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (space, tab, newline)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def whitespace_tokens(col: Column) -> Column:
    """Split an id-list attribute on runs of whitespace into whole tokens.

    Absent (null) or blank lists give an empty array, so ``P1`` never matches
    inside ``P12`` and a missing attribute never produces a phantom ``''`` token.
    """
    stripped = strip_whitespace(col)
    return F.when(stripped.isNull() | (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+")
    )
