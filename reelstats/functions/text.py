"""String expressions used by the CSV ingest jobs and the catalog queries.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.columns import as_column

# A field delimiter counts only when an even number of double quotes follows
# it up to the end of the line, i.e. when it is not inside a quoted field.
# The quantifiers are possessive so that lines with many quotes cannot make
# the regex engine backtrack deeply.
QUOTE_AWARE_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
QUOTE_AWARE_PIPE = r'\|(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# White space as Unicode defines it, plus the ASCII information separators
# U+001C..U+001F that Python's str.isspace also counts as space.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Characters removed by a Java-style trim: every code point up to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# An integer: optional sign and ASCII decimal digits (64-bit range is checked
# by the cast).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number as a Java double parser reads it (optional sign, digits
# with an optional fraction, optional exponent), or the literal NaN.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"^[+-]?NaN\z"


def java_trim(col: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's trim does."""
    return F.btrim(as_column(col), F.lit(CONTROL_AND_SPACE))


def split_quoted(col: Column | str, delimiter_pattern: str, delimiter: str) -> Column:
    """Split at delimiters outside double quotes; quotes stay in the fields.

    Strings without any quote take the plain split, which gives the same
    result without the look-ahead scan.
    """
    c = as_column(col)
    return F.when(c.contains('"'), F.split(c, delimiter_pattern)).otherwise(
        F.split(c, "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter)
    )


def csv_fields(line: Column | str) -> Column:
    """Split one export line into fields.

    Trailing commas are dropped first, then the line is split at every comma
    outside double quotes. Fields keep their quotes and padding; an empty
    line gives one empty field.
    """
    stripped = F.regexp_replace(as_column(line), r",+\z", "")
    return split_quoted(stripped, QUOTE_AWARE_COMMA, ",")


def field(fields: Column | str, index: int) -> Column:
    """The trimmed field at ``index``, or null when the line is too short."""
    return java_trim(F.get(as_column(fields), index))


def parse_long(col: Column | str) -> Column:
    """A trimmed text as a 64-bit integer, or null when it is not one."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """A trimmed text as a double when it is a decimal number or NaN, else null."""
    c = as_column(col)
    return F.when(c.rlike(DECIMAL_PATTERN) | c.rlike(NAN_PATTERN), c.try_cast("double"))


def strip_outer_quotes(col: Column | str) -> Column:
    """Remove one leading and one trailing double quote, each if present.

    Doubled quotes inside the text are left as they are.
    """
    return F.regexp_replace(as_column(col), r'^"|"\z', "")


def normalized_tag_ascii(col: Column | str) -> Column:
    """Tag normalisation for pure-ASCII text: lower case, trimmed, runs of
    white space collapsed to one space. For ASCII, Unicode NFC changes nothing
    and the default lower-case mapping is the ASCII one."""
    ws = r"[\t\n\x0B\f\r\x1C-\x1F ]+"
    lowered = F.lower(as_column(col))
    return F.regexp_replace(F.regexp_replace(lowered, ws, " "), r"^ | \z", "")
