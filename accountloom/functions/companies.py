"""Normalization of company websites, names and tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName

# Legal suffixes that vendors append to company names. A name may have more than one.
LEGAL_SUFFIXES = ("inc", "llc")

_HOST_PATTERN = r"\A(?:https?://)?+(?:www\.)?+([^/:?#.]*\.[^/:?#]*)"
_ONLY_SUFFIXES_PATTERN = rf"(?:(?:{'|'.join(LEGAL_SUFFIXES)}) )*+\z"
_BASE_NAME_PATTERN = (
    rf"(?s)\A (?!{_ONLY_SUFFIXES_PATTERN})(.+?) {_ONLY_SUFFIXES_PATTERN}"
)


def website_host(website: ColumnOrName) -> Column:
    """Extract the lowercased host from a URL, without scheme, ``www.``, port or path.

    Returns null if the host has no dot, as with ``n/a``.
    """
    return _regexp_extract_or_null(F.lower(F.trim(website)), _HOST_PATTERN)


def company_name_key(name: ColumnOrName) -> Column:
    """Lowercase a company name and strip dots, commas, extra spaces and trailing legal suffixes.

    ``Velt Inc``, ``Velt Inc LLC`` and ``VELT, INC.`` all normalize to the match key ``velt``.
    The key is null if nothing remains.
    """
    padded_name = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(name), F.lit(" ")), "[ .,]+", " "
    )
    return _regexp_extract_or_null(padded_name, _BASE_NAME_PATTERN)


def split_tags(tags: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty tags, preserving order."""
    return F.array_remove(F.transform(F.split(tags, ","), lambda tag: F.trim(tag)), "")


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if the pattern does not match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)
