"""Version and asset-id text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbylens.rules import PATCH_PATTERN, PATCH_SUFFIX

# Lower-case letter before an upper-case letter or digit, or a digit before a
# lower-case letter.  Matches consume both characters, so they never overlap.
CAMEL_BOUNDARY = "([a-z])([A-Z0-9])|([0-9])([a-z])"


def patch_of(version: Column, suffix: str = PATCH_SUFFIX, pattern: str = PATCH_PATTERN) -> Column:
    """Patch of a free-text game version: the first ``digits.digits`` plus ``suffix``.

    NULL when the version is NULL or holds no such text (never the bare suffix).
    """
    return F.concat(F.regexp_substr(version, F.lit(pattern)), F.lit(suffix))


def strip_asset_prefix(asset_id: Column) -> Column:
    """Text after the last ``_`` of an asset id (the id itself if it has none)."""
    return F.substring_index(asset_id, "_", -1)


def split_camel_case(text: Column) -> Column:
    """Insert a space at each lower/upper, lower/digit and digit/lower boundary."""
    return F.regexp_replace(text, F.lit(CAMEL_BOUNDARY), F.lit("$1$3 $2$4"))


def map_strings(array: Column, fn) -> Column:
    """Apply ``fn`` to every element of a string array, keeping NULL elements."""
    return F.transform(array, fn)


def map_nested_strings(array: Column, fn) -> Column:
    """Apply ``fn`` to every element of an array of string arrays."""
    return F.transform(array, lambda inner: F.transform(inner, fn))
