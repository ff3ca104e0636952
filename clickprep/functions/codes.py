"""Normalize free-text fields in the log and the code dictionary."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split_part,
    when,
)

# Maps each ad format code to the format names logged by the ad server.
AD_FORMATS = {
    "01": ("mba", "nor", "banner", "mbw"),
    "02": ("sky", "mbb", "sky_m"),
    "03": ("ico", "ico_m"),
    "04": ("scn",),
    "05": ("nct", "mct"),
    "07": ("pnt", "mnt"),
}
BANNER_FORMAT = "01"

# Maps each platform code to its case-sensitive aliases in the log.
PLATFORMS = {
    "01": ("web", "w", "W"),
    "02": ("mobile", "m", "M"),
}

# Script types that are remapped to a similar type.
MERGED_SCRIPT_TYPES = {"14": "03"}

# Placeholders for an unknown format or platform, and for an empty browser or OS, respectively.
UNKNOWN_CODE = "null"
VACANT = "vacant"

# Captures the raw value of the first "code" key: either a quoted string or everything up to the
# next comma or brace. Possessive quantifiers prevent a regex stack overflow on very long values.
_BROWSER_CODE_PATTERN = r'"code":\s*("(?:[^"\\]++|\\[^\n])*+"|[^,}]*)'


def _lookup_code(
    name: Column, aliases_by_code: Mapping[str, tuple[str, ...]]
) -> Column:
    cases = [
        when(name.isin(*aliases), code) for code, aliases in aliases_by_code.items()
    ]
    return coalesce(*cases, lit(UNKNOWN_CODE))


def ad_format_code(ad_product: Column) -> Column:
    return _lookup_code(ad_product, AD_FORMATS)


def platform_code(platform: Column) -> Column:
    return _lookup_code(platform, PLATFORMS)


def browser_code(browser: Column) -> Column:
    """Extract the raw JSON value of ``code``, including quotes, or ``''`` if it is missing.

    Uses a regex instead of a JSON parser because logged values are often truncated.
    """
    return regexp_extract(browser, _BROWSER_CODE_PATTERN, 1)


def strip_quotes(text: Column) -> Column:
    """Remove one pair of enclosing double quotes, leaving escape sequences unchanged."""
    return regexp_replace(text, r'(?s)\A"(.*)"\z', "$1")


def merged_script_type(code: Column) -> Column:
    return coalesce(
        *[when(code == old, new) for old, new in MERGED_SCRIPT_TYPES.items()], code
    )


def fill_vacant(text: Column) -> Column:
    """Replace empty strings with the ``VACANT`` placeholder. Nulls are preserved."""
    return when(text == "", VACANT).otherwise(text)


def feature_cross(left: Column, right: Column) -> Column:
    """Cross two categorical features into one. Returns null if either is null."""
    return concat(left, lit("_"), right)


def parse_size(size: Column) -> tuple[Column, Column]:
    """Parse a size such as ``300_250`` into width and height. Non-numeric parts become null."""

    def parse_part(position: int) -> Column:
        part = split_part(size, lit("_"), lit(position))
        return regexp_extract(part, r"\A *([0-9]{1,9}) *\z", 1).try_cast("int")

    return parse_part(1), parse_part(2)
