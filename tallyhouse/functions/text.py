"""Column expressions for full text documents. Each runs in time linear in the document length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, which excludes the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The ASCII file, group, record and unit separators, which Python also treats as whitespace.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def count_line_feeds(text: Column) -> Column:
    """Count the line feeds in `text`."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).cast(
        "long"
    )


def line_count(text: Column) -> Column:
    """Count the lines in `text`, including a final line with no trailing line feed."""
    return count_line_feeds(text) + ((text != "") & ~text.endswith("\n")).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
