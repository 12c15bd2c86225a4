"""Text expressions: output file names, category codes, page labels, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cannot appear in a Windows file name; each becomes '_'.
FORBIDDEN_FILE_CHARS = '\\/:*?"<>|'

# A measurement text counts as a number when, trimmed of ASCII white space, it
# matches this pattern (no hex, no 'NaN', no full-width digits).
NUMERIC_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def sanitize_name(name: Column) -> Column:
    """File-safe form of a cycle name.

    Strip leading and trailing white space (Unicode spaces included), use
    'noname' when nothing is left, then replace each forbidden character.
    """
    stripped = F.regexp_replace(name, r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")
    base = F.when(stripped == "", F.lit("noname")).otherwise(stripped)
    return F.translate(base, FORBIDDEN_FILE_CHARS, "_" * len(FORBIDDEN_FILE_CHARS))


def pair_file_name(name: Column) -> Column:
    """'<sanitized name>.csv'."""
    return F.concat(sanitize_name(name), F.lit(".csv"))


def category_parts(code: Column) -> tuple[Column, Column, Column]:
    """Large (first 2), medium (characters 3-4) and small (last 2) codes."""
    return F.substring(code, 1, 2), F.substring(code, 3, 2), F.right(code, F.lit(2))


def page_label(page_no: Column) -> Column:
    """Sheet label of a 1-based page: 'A'..'Z', then one letter twice.

    Pages 27-52 are all 'AA', 53-78 'BB', and so on; past page 702 the
    character is simply chr(64 + n), no longer a letter.
    """
    first = F.chr(F.lit(64) + page_no)
    block = F.chr(F.lit(64) + F.floor((page_no - 1) / 26))
    return F.when(page_no <= 26, first).otherwise(F.concat(block, block))


def trim_ascii(text: Column) -> Column:
    """Remove ASCII white space at both ends (not Unicode spaces)."""
    return F.regexp_replace(text, f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def numeric_value(text: Column) -> Column:
    """The double value of a numeric measurement text, else null."""
    t = trim_ascii(text)
    return F.when(t.rlike(NUMERIC_TEXT_PATTERN), t.try_cast("double"))


def value_text(col: Column, data_type: str) -> Column:
    """Text form of a measurement value, as profiling reads it.

    Doubles that are NaN read as 'NaN' (not numeric); integers and decimals
    are their digits; strings stay as they are.
    """
    if data_type in ("double", "float"):
        return F.when(F.isnan(col), F.lit("NaN")).otherwise(col.cast("string"))
    return col.cast("string")


def shortest_decimal_text(value: Column) -> Column:
    """Shortest plain decimal text that reads back as the same double.

    Spark's double-to-string cast gives the shortest round-trip digits,
    switching to 'd.dddE±n' outside [1e-3, 1e7); those are expanded back to
    plain notation by moving the decimal point. Whole numbers lose '.0'.
    """
    s = value.cast("string")
    sign = F.regexp_extract(s, r"^(-?)", 1)
    int_part = F.regexp_extract(s, r"^-?(\d+)", 1)
    frac = F.regexp_extract(s, r"^-?\d+\.(\d+)", 1)
    exp = F.coalesce(F.regexp_extract(s, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    digits = F.concat(int_part, frac)
    point = F.length(int_part) + exp
    n = F.length(digits)
    plain = (F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
             .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                 F.substring(digits, point + 1, n))))
    # Drop trailing fraction zeros and a bare point, and leading integer zeros.
    plain = F.regexp_replace(plain, r"(\.\d*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", "")
    plain = F.regexp_replace(plain, r"^0+(\d)", "$1")
    text = F.concat(sign, plain)
    return F.when(value.isNull(), None).when(F.isnan(value), F.lit("NaN")).otherwise(text)
