"""Text cleaning expressions: stripping, missing-value tokens, title case, category maps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# Cell texts that header-row text readers treat as missing, matched exactly
# (case-sensitive, untrimmed).  The empty string is included.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Free-text congestion spellings, lower-cased and trimmed, and their level.
CONGESTION_LEVELS = {
    "low": "Low",
    "medium": "Medium",
    "med": "Medium",
    "mid": "Medium",
    "high": "High",
    "hi": "High",
}


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def null_tokens_to_null(c: Column, tokens: list[str] | None = None) -> Column:
    """Null the cell when its exact text is a missing-value token; keep it otherwise."""
    toks = NULL_TOKENS if tokens is None else tokens
    return F.when(c.isin(*toks), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Null when the stripped text is empty."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Runs are maximal sequences of letters of any script; every other character
    (spaces, tabs, hyphens, digits) is kept in place and nothing is trimmed, so
    ``'semi-wet'`` becomes ``'Semi-Wet'``.  Null stays null.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def map_category(c: Column, mapping: Mapping[str, str], default: str = "Unknown", case_sensitive: bool = False) -> Column:
    """Look up the stripped text (lower-cased unless ``case_sensitive``) in ``mapping``.

    Anything not found, and null, gives ``default``, so the result is never null.
    """
    key = strip(c) if case_sensitive else F.lower(strip(c))
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k if case_sensitive else k.lower()), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def congestion_level(c: Column) -> Column:
    """Map free-text congestion onto Low, Medium, High or Unknown, ignoring case and padding."""
    return map_category(c, CONGESTION_LEVELS)


def capitalize_first(c: Column) -> Column:
    """First character upper case, the rest lower case (``'summer'`` -> ``'Summer'``)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
