"""Column expressions shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, mapping null to empty and invalid UTF-8 bytes to replacement characters."""
    text = named(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def split_words(column: Column | str) -> Column:
    """Split text into an ordered array of words. Null gives an empty array."""
    return F.regexp_extract_all(sanitize_text(column), F.lit(WORD_PATTERN), 0)


def hex_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)
