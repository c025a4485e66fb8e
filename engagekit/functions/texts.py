"""Comparing texts as people type them, by Unicode rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_each(text: Column) -> Column:
    """A text with every character lower-cased by itself, whatever stands beside it.

    Only capital sigma and dotted capital I are lower-cased otherwise in
    context, so only texts with one of them are taken apart.
    """
    each = F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)),
                                    lambda c: F.substring(F.lower(c), 1, 1)), "")
    return F.when(text.rlike("[Σİ]"), each).otherwise(F.lower(text))


def plain(text: Column) -> Column:
    """Lower case, with one blank for every run of white space between words and none at the ends."""
    return F.trim(F.regexp_replace(lower_each(text), r"\p{IsWhite_Space}+", " "))
