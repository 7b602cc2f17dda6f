"""Parsing of the classic syslog header ``MMM d HH:mm:ss host``.

The header has no year.  It is supplied per line: the latest year that does
not put the time after a given instant (the moment the log was collected), so
a log crossing New Year gets December lines in the old year.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglode.functions.text import HEADER_PIECES, WHITESPACE_RUN, pieces

# English month abbreviations in calendar order, matched with exact case.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

DAY_PATTERN = r"^[0-9]{1,2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def epoch_of(instant: str | dt.datetime) -> int:
    """UTC epoch seconds of ``'YYYY-MM-DD HH:MM:SS'`` (read as UTC) or a datetime."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(instant.timetuple())


def valid_headers(line: Column | str, as_of: str | dt.datetime) -> Column:
    """Array of the line's header, a struct ``(event_time timestamp, host string)``; empty if it is not valid.

    Pieces 1-4 of a valid header are a month abbreviation, a one- or two-digit
    day valid for that month and year, ``HH:mm:ss`` with hour 00-23, and a
    host.  A line that starts with whitespace has an empty first piece and so
    never parses.  ``inline`` of the array keeps the lines with a valid header
    and reads each line once, whereas a filter on a parsed column reads it again.
    """
    as_of_epoch = epoch_of(as_of)
    as_of_year = dt.datetime.fromtimestamp(as_of_epoch, dt.timezone.utc).year
    line = F.col(line) if isinstance(line, str) else line

    def header(p: Column) -> Column:
        month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.try_element_at(p, F.lit(1)))
        day, clock, host = (F.try_element_at(p, F.lit(i)) for i in (2, 3, 4))
        valid = (month > 0) & day.rlike(DAY_PATTERN) & clock.rlike(TIME_PATTERN) & (host != "")

        def stamp(year: int) -> Column:
            return F.try_make_timestamp(
                F.lit(year), month.cast("int"), day.cast("int"),
                F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"),
                F.substring(clock, 7, 2).cast("decimal(16,6)"), F.lit("UTC"))

        this_year = stamp(as_of_year)
        chosen = F.when(F.unix_seconds(this_year) <= F.lit(as_of_epoch), this_year).otherwise(stamp(as_of_year - 1))
        return F.struct(F.when(valid, chosen).alias("event_time"), host.alias("host"))

    # Arrays of one element name the pieces and the time, so that each line is split and read once, not at every mention.
    head = F.array(F.split(line, WHITESPACE_RUN, HEADER_PIECES + 1))
    return F.filter(F.transform(head, header), lambda h: h["event_time"].isNotNull())


def parse_header(line: Column | str, as_of: str | dt.datetime) -> Column:
    """Struct ``(event_time timestamp, epoch bigint, host string, n_pieces int)``.

    ``event_time``, ``epoch`` and ``host`` are null unless the line has one of :func:`valid_headers`.
    """
    found = F.try_element_at(valid_headers(line, as_of), F.lit(1))
    return F.struct(
        found["event_time"].alias("event_time"),
        F.unix_seconds(found["event_time"]).alias("epoch"),
        found["host"].alias("host"),
        F.size(pieces(line)).alias("n_pieces"),
    )
