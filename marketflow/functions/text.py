"""Text normalisation for place names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accented letters folded to plain ones when place names are normalised:
# the 24 lower-case letters, then their 24 capitals, position by position.
ACCENTED_LETTERS = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN_LETTERS = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Replace each accented letter by its plain letter."""
    return F.translate(_col(c), ACCENTED_LETTERS, PLAIN_LETTERS)


def normalize_city(c: Column | str) -> Column:
    """City key: fold accents, hyphens to spaces, lower-case, trim outer spaces.

    Only spaces are trimmed (``trim`` leaves tabs and inner spaces alone), so
    two spellings that differ by an inner double space stay different.
    """
    return F.trim(F.lower(F.regexp_replace(fold_accents(c), "-", " ")))


def normalize_state(c: Column | str) -> Column:
    """State code key: upper-case and trim outer spaces."""
    return F.trim(F.upper(_col(c)))


def sentence_case(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case ('Sao paulo').

    Unlike ``initcap`` this does not capitalise later words.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def cut(c: Column | str, n: int) -> Column:
    """Keep the first ``n`` characters, as a bounded VARCHAR column would."""
    return F.substring(_col(c), 1, n)
