"""Parse numbers and timestamps from manually entered text. Unparsable values become null.

Spark's casts are too permissive (accepting "1d", "0x1p3" or a bare year), so values are validated by regex first.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.errors import InvalidSettingsError
from patronage.functions.numeric import finite_or_null

# Strings that represent missing values in CSV exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
)

ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMATS = (ISO_FORMAT, "M/d/yyyy H:mm")

_NON_DECIMAL_PATTERN = "[^-+. eE0123456789]"
_INTEGER_PATTERN = r"\A *+([+-]?+\d++)(?:\.0*+)?+ *+\z"

# Maps each supported date format token to its datetime component and regex.
_DATE_FIELDS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
    "SSS": ("fraction", r"\d{1,9}"),
}


def null_if_missing(text: Column) -> Column:
    """Replace any of the `NULL_MARKERS` with null, leaving other values unchanged."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a finite double, allowing a sign, an exponent and surrounding spaces."""
    return finite_or_null(
        F.when(~text.rlike(_NON_DECIMAL_PATTERN), text).try_cast("double")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse text like "17" or "17.0" as a bigint. It is never cast to double, so long ids keep full precision."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.regexp_extract(text, _INTEGER_PATTERN, 1)
    ).try_cast("bigint")


def text_id(text: Column) -> Column:
    """Normalize spreadsheet-exported ids such as "17.0" to "17", leaving other ids unchanged."""
    return F.regexp_replace(text, r"\A(\d++)\.0\z", "$1")


def parse_utc_time(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text as UTC, regardless of session time zone, using the first of `formats` that yields a valid timestamp.

    Formats consist of yyyy, MM or M, dd or d, and optionally HH or H, mm, ss and SSS. Single-quote any other letters.
    """
    if not formats:
        raise InvalidSettingsError("Give at least one date format")
    return F.coalesce(
        *[_parse_with_format(F.trim(text), date_format) for date_format in formats]
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern, parts = "", []
    for match in re.finditer(r"'[^']*'|([A-Za-z])\1*|.", date_format):
        if match[1] and match[0] not in _DATE_FIELDS:
            raise InvalidSettingsError(
                f"The date format {date_format} has the unknown field {match[0]}"
            )
        if match[1]:
            part, digit_pattern = _DATE_FIELDS[match[0]]
            parts.append(part)
            pattern += f"({digit_pattern})"
        else:
            pattern += re.escape(match[0].strip("'"))
    if not {"year", "month", "day"} <= set(parts):
        raise InvalidSettingsError(
            f"The date format {date_format} needs a year, a month and a day"
        )

    groups = dict.fromkeys(("hour", "minute", "second", "fraction"), "00")
    groups |= {
        part: f"${group_index}" for group_index, part in enumerate(parts, start=1)
    }
    regex = rf"\A{pattern}\z"
    iso_template = "{year}-{month}-{day} {hour}:{minute}:{second}.{fraction}".format(
        **groups
    )
    iso_text = (
        text
        if date_format == ISO_FORMAT
        else F.regexp_replace(text, regex, iso_template)
    )
    return F.concat(F.when(text.rlike(regex), iso_text), F.lit("Z")).try_cast(
        "timestamp"
    )
