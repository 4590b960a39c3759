"""Date and time expressions.

Every expression here is independent of ``spark.sql.session.timeZone``: days and
hours are derived from integer epoch arithmetic or from the text as written, so
the same job gives the same days on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 timestamp as the chatbot API writes it: date, 'T', time of day
# (hours 00-23, minutes and seconds 00-59), optional fraction, optional 'Z' or
# +hh:mm / -hh:mm offset of less than a day. It must match the whole text.
ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
)

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_record_date(col: Column | str) -> Column:
    """The calendar date written in an ISO timestamp string, offset ignored.

    NULL unless the text is a valid ISO 8601 timestamp: the pattern above, a date
    that exists (no month 13, no Feb 30) and a year from 0001. '2024-01-08T23:30:00-05:00'
    is 2024-01-08 even though the instant falls on 2024-01-09 in UTC, which is how
    the reports have always dated API records. No time zone is involved.
    """
    text = _c(col)
    shaped = text.rlike(rf"\A{ISO_TIMESTAMP_PATTERN}\z") & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def iso_utc_epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of the instant an ISO string denotes; a missing offset or 'Z' means UTC."""
    text = _c(col)
    days = F.unix_date(iso_record_date(text)).cast("long")
    hh = F.substring(text, 12, 2).cast("long")
    mi = F.substring(text, 15, 2).cast("long")
    ss = F.substring(text, 18, 2).cast("long")
    offset = F.regexp_extract(text, r"([+-])(\d{2}):(\d{2})$", 0)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_secs = F.when(
        offset != "",
        sign * (F.substring(offset, 2, 2).cast("long") * 3600 + F.substring(offset, 5, 2).cast("long") * 60),
    ).otherwise(F.lit(0))
    wall = days * 86400 + hh * 3600 + mi * 60 + ss
    return wall - off_secs


def iso_utc_epoch_micros(col: Column | str) -> Column:
    """Epoch microseconds of the instant an ISO string denotes, further digits cut off; NULL unless it is valid."""
    digits = F.regexp_extract(_c(col), r"\.(\d{1,6})", 1)
    return iso_utc_epoch_seconds(col) * 1_000_000 + F.rpad(digits, 6, "0").cast("long")


def local_wall_clock(epoch_seconds: Column, zone: str) -> Column:
    """TIMESTAMP_NTZ wall-clock time in ``zone`` of an epoch-seconds instant."""
    utc_ntz = F.timestamp_add("SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP (an instant), whatever the session time zone."""
    micros = F.unix_micros(_c(col))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int"))


def whole_seconds(col: Column | str) -> Column:
    """Epoch seconds of a timestamp, fractions truncated (00.9 s and 01.1 s are 0 and 1)."""
    return F.unix_seconds(_c(col))


def iso_record_date_sql(expr: str) -> str:
    """DuckDB SQL for ``iso_record_date``, used by the reference queries that check the jobs."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{ISO_TIMESTAMP_PATTERN}') "
        f"AND substr({expr}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') IS NOT NULL "
        f"THEN CAST(substr({expr}, 1, 10) AS DATE) END)"
    )


def utc_date_sql(expr: str) -> str:
    """DuckDB SQL for ``utc_date`` of a TIMESTAMPTZ column."""
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def half_up_div_sql(a: str, b: str) -> str:
    """DuckDB SQL for ``half_up_div``: a / b rounded half away from zero, NULL unless b > 0."""
    return f"(CASE WHEN ({b}) > 0 THEN sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))) END)"
