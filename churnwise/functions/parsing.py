"""Column expressions that type raw export text: dates and boolean flags.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is a calendar date, optionally followed by a space or 'T' and a time of
# day with an optional fraction. The pattern only checks the layout; impossible dates
# such as 2023-02-29 are rejected by the cast that follows. `\z` anchors at the very end,
# so a trailing newline does not slip through.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

# Flag spellings, compared after trimming outer white space and lower-casing.
TRUE_FLAG_WORDS = ("true", "1", "yes")
FALSE_FLAG_WORDS = ("false", "0", "no")

# White space removed around flag text: space, tab, newline, carriage return,
# vertical tab and form feed.
FLAG_WHITESPACE = " \t\n\r\x0b\x0c"

# Text that a headed CSV export uses for a missing value; each becomes null on reading.
MISSING_VALUE_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Date or date-time text to TIMESTAMP_NTZ; anything unreadable becomes null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def normalise_flag_text(c: Column | str) -> Column:
    """Flag text without outer white space, lower-cased."""
    return F.lower(F.btrim(_col(c).cast("string"), F.lit(FLAG_WHITESPACE)))


def parse_flag(c: Column | str) -> Column:
    """Flag text to a never-null boolean: only 'true', '1' and 'yes' are true."""
    return F.coalesce(normalise_flag_text(c).isin(*TRUE_FLAG_WORDS), F.lit(False))


def flag_text_is_readable(c: Column | str) -> Column:
    """Whether non-null flag text is one of the known true or false spellings."""
    return normalise_flag_text(c).isin(*TRUE_FLAG_WORDS, *FALSE_FLAG_WORDS)


def null_missing_tokens(c: Column | str) -> Column:
    """Null for an empty field or a missing-value token, the text unchanged otherwise."""
    text = _col(c)
    return F.when((text == F.lit("")) | text.isin(*MISSING_VALUE_TOKENS), F.lit(None)).otherwise(text)


def midnight(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ cut to midnight of its day."""
    return _col(c).cast("date").cast("timestamp_ntz")
