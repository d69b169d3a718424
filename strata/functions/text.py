"""Tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every run of characters other than ASCII letters, ASCII digits and spaces becomes a space.
NON_WORD = "[^a-zA-Z0-9 ]+"


def tokens(text: Column) -> Column:
    """ASCII letters and digits only, lower case, split on spaces, empties dropped."""
    cleaned = F.lower(F.regexp_replace(text, NON_WORD, " "))
    return F.array_remove(F.split(cleaned, " "), "")


def anchored_pairs(toks: Column) -> Column:
    """first token + ' ' + each later token (empty for fewer than two tokens)."""
    n = F.size(toks)
    later = F.slice(toks, F.lit(2), F.greatest(n - 1, F.lit(0)))
    # The first token is repeated outside the lambda, so the lambda never
    # re-evaluates the token expression per element.
    firsts = F.array_repeat(F.get(toks, 0), F.greatest(n - 1, F.lit(0)))
    return F.when(n >= 2, F.zip_with(firsts, later, lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(
        F.array().cast("array<string>")
    )


def adjacent_pairs(toks: Column) -> Column:
    """Each token joined to the next one (empty for fewer than two tokens)."""
    n = F.size(toks)
    left = F.slice(toks, F.lit(1), F.greatest(n - 1, F.lit(0)))
    right = F.slice(toks, F.lit(2), F.greatest(n - 1, F.lit(0)))
    return F.when(n >= 2, F.zip_with(left, right, lambda a, b: F.concat(a, F.lit(" "), b))).otherwise(
        F.array().cast("array<string>")
    )
