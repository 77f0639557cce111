"""Text normalisation and keyword matching as native column expressions.

Two normalisers exist on purpose.  The ASCII one (used by the rule score)
keeps only a-z and white space; the Unicode one (used by the title tools)
keeps letters and digits of every script and the underscore.  Keyword
matching is by substring everywhere, so 'environmental' also yields
'environment' and 'window' yields 'wind'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_normalise(c: str | Column) -> Column:
    """null -> ''; lower case; non [a-z whitespace] -> ' '; squeeze; trim."""
    low = F.lower(F.coalesce(_col(c), F.lit("")))
    only = F.regexp_replace(low, r"[^a-z\s]", " ")
    return F.trim(F.regexp_replace(only, r"\s+", " "))


def unicode_normalise(c: str | Column) -> Column:
    """null -> ''; lower case; keep letters/digits of any script, '_' and
    white space, everything else -> ' '; squeeze; trim."""
    low = F.lower(F.coalesce(_col(c), F.lit("")))
    only = F.regexp_replace(low, r"[^\p{L}\p{N}_\s]", " ")
    return F.trim(F.regexp_replace(only, r"\s+", " "))


def any_keyword(text: str | Column, keywords: Sequence[str]) -> Column:
    """True when some keyword is a substring of ``text`` (null text -> false).

    An OR of ``contains`` stays inside whole-stage code generation.
    """
    t = F.coalesce(_col(text), F.lit(""))
    out = F.lit(False)
    for k in keywords:
        out = out | t.contains(k)
    return out


def keyword_count(text: str | Column, keywords: Sequence[str]) -> Column:
    """Number of distinct keywords that are substrings of ``text``."""
    t = F.coalesce(_col(text), F.lit(""))
    out = F.lit(0)
    for k in keywords:
        out = out + t.contains(k).cast("int")
    return out


def keyword_list(text: str | Column, keywords: Sequence[str]) -> Column:
    """Keywords contained in ``text``, in list order, each at most once."""
    t = F.coalesce(_col(text), F.lit(""))
    hits = [F.when(t.contains(k), F.lit(k)) for k in keywords]
    if not hits:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*hits))


def word_count(normalised: str | Column) -> Column:
    """Space-separated words of an already normalised text; 0 when empty."""
    c = _col(normalised)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " ")))
