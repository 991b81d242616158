"""Timestamp arithmetic, parsing and formatting, all independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import SLIDE_SECONDS, WINDOW_SECONDS

MICROS_PER_SECOND = 1_000_000

# ISO-8601 with optional fractional seconds and a required offset. A plain cast is too permissive.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})\z"


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of milliseconds from ``start`` to ``end``."""
    return F.unix_millis(end) - F.unix_millis(start)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to the first epoch-aligned interval boundary at or after it."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, seconds * MICROS_PER_SECOND))


def sliding_window(
    timestamp: Column | str, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS
) -> Column:
    """Return each half-open, epoch-aligned window containing the timestamp, as the ``window`` column."""
    return F.window(timestamp, f"{size} seconds", f"{slide} seconds")


def get_max_timestamp(df: DataFrame, timestamp_col: str = "received_at") -> Column:
    """Return the maximum timestamp, used as the current time when replaying historical data.

    It is computed eagerly so that filters on it are pushed down to the scan as literals.
    """
    micros = df.selectExpr(f"unix_micros(max(`{timestamp_col}`))").first()[0]
    return F.expr(f"timestamp_micros(bigint({'NULL' if micros is None else micros}))")


def is_recent(timestamp_col: str, seconds: int, now: Column) -> Column:
    """Return whether less than ``seconds`` have elapsed between the timestamp and ``now``."""
    return F.col(timestamp_col) > add_seconds(now, -seconds)


def parse_iso_time(text: str = "timestamp_text") -> Column:
    """Parse an ISO-8601 string to a timestamp, or null for any other format or an invalid date."""
    # Java limits zone offsets to 18 hours, so larger offsets must be subtracted manually.
    offset_adjusted = F.expr(
        f"try_to_timestamp(left(`{text}`, length(`{text}`) - 6) || 'Z')"
        f" - try_cast(right(`{text}`, 6) AS INTERVAL HOUR TO MINUTE)"
    )
    return F.when(
        F.regexp_like(text, F.lit(ISO_TIME_PATTERN)),
        F.coalesce(F.try_to_timestamp(text), offset_adjusted),
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    elapsed = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def format_iso_time(timestamp: Column | str, suffix: str = "+00:00") -> Column:
    """Format a timestamp as ISO-8601 in UTC, always with six fractional digits."""
    seconds = F.replace(
        _format_whole_seconds(to_utc_ntz(timestamp)), F.lit(" "), F.lit("T")
    )
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND).cast("string"), 6, "0"
    )
    return F.concat(seconds, F.lit("."), fraction, F.lit(suffix))


def time_of_day(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp as ``HH:MM:SS`` local time in ``zone``."""
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), to_utc_ntz(timestamp))
    return F.substring_index(_format_whole_seconds(local_time), " ", -1)


def _format_whole_seconds(timestamp_ntz: Column) -> Column:
    # date_format converts through the session time zone, which would shift values that fall in a DST gap.
    return F.substring_index(timestamp_ntz.cast("string"), ".", 1)
