"""Column expressions for seasons, time zone conversion and request dates.

All timestamps are ``timestamp_ntz``. These helpers avoid ``date_trunc``, ``date_format`` and
``timestampdiff``, which implicitly cast to a time-zone-aware timestamp, so results never depend on
the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverline.functions.columns import ColumnOrName, as_column

SEASON_FIRST_MONTH = 9
BOOK_HOURS_BEHIND_UTC = 5
LEAGUE_ZONE = "America/New_York"
MICROS_PER_HOUR = 3_600_000_000


def season_of(day: ColumnOrName) -> Column:
    """Return the season label, such as ``2022-23`` for 1 September 2022 to 31 August 2023."""
    start_year = _season_year(day)
    end_year_suffix = F.lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return F.concat(start_year.cast("string"), F.lit("-"), end_year_suffix)


def season_start(day: ColumnOrName) -> Column:
    """Return the first day of the season containing ``day``."""
    return F.make_date(_season_year(day), F.lit(SEASON_FIRST_MONTH), F.lit(1))


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def utc_to_book_time(utc: ColumnOrName) -> Column:
    """Convert UTC to the fixed offset used for stored events, ignoring daylight saving time."""
    return as_column(utc) - hours(BOOK_HOURS_BEHIND_UTC)


def book_time_to_utc(book_time: ColumnOrName) -> Column:
    """Convert sportsbook time to UTC. This is the inverse of ``utc_to_book_time``."""
    return as_column(book_time) + hours(BOOK_HOURS_BEHIND_UTC)


def utc_to_zone(utc: ColumnOrName, zone: str = LEAGUE_ZONE) -> Column:
    """Convert UTC to local time in ``zone``, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00:00."""
    day = F.to_date(time)
    # Casting an interval truncates to whole seconds, so scale it first to preserve microseconds.
    micros_of_day = ((as_column(time) - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "bigint"
    )
    return F.unix_date(day) * (24 * MICROS_PER_HOUR) + micros_of_day


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference ``end - start`` in fractional hours."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_HOUR


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + hours(F.hour(time))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def week_number(time: ColumnOrName) -> Column:
    """Return the week index since the Unix epoch, with weeks starting on Monday."""
    return F.floor((F.unix_date(F.to_date(time)) + 3) / 7)


def month_label(time: ColumnOrName) -> Column:
    """Format a timestamp as year and month, such as ``2023-01``."""
    return F.substring_index(F.to_date(time).cast("string"), "-", 2)


def resolve_date_bound(bound: ColumnOrName, run_date: ColumnOrName) -> Column:
    """Default a null log request bound to the day before ``run_date``, the last completed day."""
    return F.coalesce(bound, F.date_sub(run_date, 1))


def _season_year(day: ColumnOrName) -> Column:
    return F.year(F.add_months(day, 1 - SEASON_FIRST_MONTH))
