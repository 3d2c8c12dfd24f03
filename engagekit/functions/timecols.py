"""Epoch units, UTC days and ISO week keys.

All helpers are arithmetic on epoch seconds, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagekit.config import MILLIS_THRESHOLD, SECONDS_PER_DAY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column = "server_timestamp") -> Column:
    """Epoch seconds of a timestamp given in seconds or milliseconds, row by row.

    A value above ``MILLIS_THRESHOLD`` is read as milliseconds and floored to
    seconds; null stays null.
    """
    ts = _col(ts)
    return F.when(ts > MILLIS_THRESHOLD, F.floor(ts / 1000)).otherwise(ts).cast("long")


def seconds_at_least(cutoff: int, ts: str | Column = "server_timestamp") -> Column:
    """``epoch_seconds(ts) >= cutoff`` written so Parquet can prune row groups.

    It is exact: a seconds value must be at least ``cutoff``, a milliseconds
    value at least ``cutoff * 1000``.  Both branches are plain comparisons on
    the stored column, which the scan accepts as pushed filters.
    """
    ts = _col(ts)
    cutoff = int(cutoff)
    return ((ts >= cutoff) & (ts <= MILLIS_THRESHOLD)) | (
        (ts > MILLIS_THRESHOLD) & (ts >= cutoff * 1000))


def seconds_in(start: int, end: int | None, ts: str | Column = "server_timestamp") -> Column:
    """``start <= epoch_seconds(ts) < end``; no upper bound when ``end`` is None."""
    cond = seconds_at_least(start, ts)
    if end is not None:
        cond = cond & (epoch_seconds(ts) < int(end))
    return cond


def utc_timestamp(seconds: str | Column) -> Column:
    """The instant of epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def utc_day(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def day_start(seconds: str | Column) -> Column:
    """Epoch seconds of the UTC midnight at or before ``seconds``."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(SECONDS_PER_DAY))


def iso_week_key_of_date(day: str | Column) -> Column:
    """ISO week of a date as ``YYYY_wWW`` (week-numbering year, two-digit week)."""
    day = _col(day)
    return F.format_string("%d_w%02d", F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day))


def iso_week_key(seconds: str | Column) -> Column:
    """ISO week key of the UTC date of epoch seconds."""
    return iso_week_key_of_date(utc_day(seconds))


def python_week_key(epoch: int) -> str:
    """ISO week key of an epoch-seconds instant, computed on the driver.

    Used only for run parameters such as ``as_of``, never for data rows.
    """
    import datetime as _dt

    d = _dt.datetime.fromtimestamp(int(epoch), tz=_dt.timezone.utc).date()
    y, w, _ = d.isocalendar()
    return f"{y}_w{w:02d}"
