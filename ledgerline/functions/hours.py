"""Opening hours written as text, checked against instants, with Spark expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:M-H:M, blanks allowed around the numbers.
RANGE_PATTERN = r"^\s*(\d{1,2})\s*:\s*(\d{1,2})\s*-\s*(\d{1,2})\s*:\s*(\d{1,2})\s*$"


def parse_range(hours: Column) -> Column:
    """The day's opening range as struct(start, end) in seconds, or null when closed.

    Only the text before the first ' - ' counts (later notes are ignored).
    The rest must be exactly one ``H:M-H:M`` range with hours 0-23 and
    minutes 0-59; anything else, such as 'Closed', empty or null, is closed.
    """
    first = F.trim(F.substring_index(hours, " - ", 1))
    matched = first.rlike(RANGE_PATTERN)
    h1, m1, h2, m2 = [
        F.when(matched, F.regexp_extract(first, RANGE_PATTERN, i).cast("int")) for i in range(1, 5)
    ]
    valid = matched & (h1 <= 23) & (h2 <= 23) & (m1 <= 59) & (m2 <= 59)
    return F.when(
        F.coalesce(valid, F.lit(False)),
        F.struct((h1 * 3600 + m1 * 60).alias("start"), (h2 * 3600 + m2 * 60).alias("end")),
    )


def weekly_ranges(week: Sequence[Column]) -> Column:
    """Seven parsed ranges, Monday to Sunday, from seven texts."""
    return F.array(*[parse_range(c) for c in week])


def seconds_of_day(instant: Column) -> Column:
    """Time of day in seconds, fractions of a second kept."""
    return F.hour(instant) * 3600 + F.minute(instant) * 60 + F.date_part(F.lit("SECOND"), instant)


def open_within(day_range: Column, instant: Column) -> Column:
    """Whether the instant's time of day lies in ``day_range`` (both ends included).

    A closed day (null range), an overnight range or a null instant is never open.
    """
    tod = seconds_of_day(instant)
    inside = (tod >= day_range["start"]) & (tod <= day_range["end"])
    return F.coalesce(inside, F.lit(False))


def open_in_week(ranges: Column, instant: Column) -> Column:
    """Whether ``instant`` falls in its weekday's range of a parsed week."""
    return open_within(F.get(ranges, F.weekday(instant)), instant)


def text_for_weekday(instant: Column, week: Sequence[Column]) -> Column:
    """The text for the instant's weekday; ``week`` runs Monday to Sunday."""
    return F.get(F.array(*week), F.weekday(instant))


def is_open(hours: Column, instant: Column) -> Column:
    """Whether ``instant`` falls inside the first ``H:M-H:M`` range of ``hours``.

    The range includes both ends at full precision; see ``parse_range``.
    """
    return open_within(parse_range(hours), instant)
