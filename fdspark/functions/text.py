"""Column expressions for tab-separated text: splitting, field counts and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Every code point that Python's str.isspace() accepts: the Unicode white space
# characters plus the information separators U+001C to U+001F. Built by rule so
# that trimming matches str.strip() exactly.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def col(name: str) -> Column:
    """A column reference that treats dots and other punctuation in the name literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def split_fields(value: Column) -> Column:
    """Split a line on tabs, keeping empty trailing pieces (so a line has tabs + 1 fields)."""
    return F.split(value, TAB, -1)


def n_fields(value: Column) -> Column:
    """Number of tab-separated fields of a line; an empty line has one field."""
    return F.size(split_fields(value))


def trim_ws(value: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner white space."""
    return F.btrim(value, F.lit(UNICODE_WHITESPACE))


# White space of one byte other than the plain space, and the tab, which no field holds.
CONTROL_WHITESPACE = [c for c in UNICODE_WHITESPACE if c < "\x80" and c not in " \t"]


def trim_all(fields: Column, line: Column | None = None) -> Column:
    """Trim every element of an array of fields.

    With `line`, the text that the fields come from, most lines take a faster way: plain ASCII without control
    characters has only plain spaces to remove.
    """
    if line is None:
        return F.transform(fields, trim_ws)
    plain = F.octet_length(line) == F.char_length(line)
    for c in CONTROL_WHITESPACE:
        plain = plain & ~line.contains(c)
    return F.when(plain, F.transform(fields, lambda f: F.trim(f))).otherwise(F.transform(fields, trim_ws))


def blank(value: Column) -> Column:
    """True for NULL or the empty string; white space alone is not blank."""
    return value.isNull() | (value == F.lit(""))
