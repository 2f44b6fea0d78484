"""Alphanumeric words and their windows as plain column expressions (no Python in tasks)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def alnum_words(text: Column) -> Column:
    """Words of ASCII digits, letters (A-Z lower-cased) and all non-ASCII characters; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)  # then the faster lower() changes A-Z alone
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once.

    Catalyst merges neighbouring projections; an array that is used inside a lambda would then be
    computed anew for each element. A lambda's own variable is not.
    """
    return F.transform(F.array(value), use)[0]


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def gram_hashes(words: Column, width: int, step: int = 1) -> Column:
    """Hashes of the runs of ``width`` words that start at words 0, ``step``, 2 ``step``, ...; empty
    where there are fewer words than ``width``."""
    def runs(h: Column) -> Column:
        starts = F.when(F.size(h) >= width, F.sequence(F.lit(1), F.size(h) - (width - 1), F.lit(step))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, width)))

    return bound(word_hashes(words), runs)
