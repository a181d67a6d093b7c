"""Cleaning, parsing and text-measuring column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price string that is a plain decimal number: digits with an optional fractional part.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# The string that the catalog uses for a missing price.
MISSING_PRICE_TEXTS = ("", "0.00")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_as(value, dtype) -> Column:
    """A literal of Spark type ``dtype``. A naive datetime for a TIMESTAMP_NTZ column goes through
    its ISO text, so the wall-clock value is kept whatever the session time zone is."""
    if isinstance(value, datetime.datetime) and dtype.typeName() == "timestamp_ntz":
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    return F.lit(value).cast(dtype)


def clean_price(c: str | Column) -> Column:
    """Price text to double: null, "", "0.00" and non-numeric text give null; "0" gives 0.0."""
    c = _col(c)
    return F.when(
        c.isNotNull() & ~c.isin(*MISSING_PRICE_TEXTS) & c.rlike(PLAIN_DECIMAL),
        c.try_cast("double"),
    )


def parse_ymd(c: str | Column) -> Column:
    """A YYYY-MM-DD string read as a calendar date; anything else (``bad``, ``0000-00-00``) is null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


# A date written in a file name, as YYYY-MM-DD or YYYY_MM_DD (one separator throughout).
FILE_DATE_PATTERN = r"([0-9]{4})([-_])([0-9]{2})\2([0-9]{2})"


def file_date(name: str | Column) -> Column:
    """The first YYYY-MM-DD or YYYY_MM_DD calendar date written in a file name, null when there is
    none. Digits of that form that are no date, such as 2025-13-40, are passed over."""
    written = F.regexp_extract_all(_col(name), F.lit(FILE_DATE_PATTERN), F.lit(0))
    dates = F.transform(written, lambda x: F.try_to_date(F.translate(x, "_", "-"), "yyyy-MM-dd"))
    return F.get(F.filter(dates, lambda d: d.isNotNull()), F.lit(0))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def word_count(c: str | Column) -> Column:
    """Maximal runs of non-whitespace characters, Unicode whitespace (and the ASCII separator
    controls) as separators; 0 for null."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(r"(?U)[^\s\x1c-\x1f]+")), F.lit(0)).cast("int")


# A token is a run of Unicode word characters or one character that is neither word nor space.
TOKEN_PATTERN = r"(?U)\w+|[^\w\s]"


def token_count(c: str | Column) -> Column:
    """Regex token count of a text, 0 for null."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(TOKEN_PATTERN)), F.lit(0)).cast("long")


def seeded_order_key(seed: int | str, *parts: str | Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>:' + parts joined by ':'``; sorting by it is a seeded shuffle
    that any engine can reproduce."""
    pieces = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(_col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def unicode_strip(c: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace, CR and LF included."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def day_ordinal(d: str | Column) -> Column:
    """Proleptic Gregorian day number of a date, day 1 being 0001-01-01."""
    return F.unix_date(_col(d).cast("date")) + F.lit(719163)


def epoch_nanos(ts: str | Column) -> Column:
    """Nanoseconds since the epoch of a naive timestamp read as UTC."""
    t = _col(ts).cast("timestamp_ntz")
    # from the written date and time, so the session time zone plays no part
    seconds = F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long") * 1000


def lenient_timestamp(c: str | Column) -> Column:
    """Text or timestamp to a naive timestamp; text that does not parse gives null."""
    return _col(c).try_cast("timestamp_ntz")
