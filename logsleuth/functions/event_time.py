"""Parse the wire forms of the event-time member into one instant.

Accepted forms:

* an integer, bare or as digit text: epoch milliseconds;
* ISO-8601 text ``yyyy-MM-dd[T| ]HH:mm:ss[.fraction][Z|±HH:MM]``; no zone means UTC.

Anything else (``junk``, ``""``, ``0000-00-00 00:00:00`` ...) gives NULL.  The parser is built
from built-in expressions only, so it runs inside whole-stage code generation; invalid
calendar values are caught by ``try_make_timestamp`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
ISO_TEXT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the range of a
# Spark timestamp.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def _part(raw: Column, pos: int, length: int) -> Column:
    return F.substring(raw, pos, length).cast("int")


def parse_event_time(raw: Column) -> Column:
    """Instant of a ``createdate`` value given as text (NULL when it is not an instant)."""
    as_long = raw.try_cast("bigint")
    in_range = as_long.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    from_millis = F.when(raw.rlike(INTEGER_TEXT) & in_range, F.timestamp_millis(as_long))

    # Date and time fields sit at fixed positions once the text matches ISO_TEXT; only the
    # optional fraction and zone need the pattern's groups.
    tail = F.substring(raw, 20, 64)
    fraction = F.regexp_extract(tail, r"^(\.[0-9]+)?", 1)
    zone = F.regexp_extract(tail, r"(Z|[+-][0-9]{2}:[0-9]{2})?$", 1)
    # Seconds with up to six fractional digits; further digits are below microseconds.
    secs = F.concat(
        F.substring(raw, 18, 2),
        F.lit("."),
        F.rpad(F.substring(F.coalesce(F.nullif(fraction, F.lit("")), F.lit(".0")), 2, 6), 6, "0"),
    ).cast("decimal(8,6)")
    # Build the wall-clock time in UTC, then subtract the zone offset (Z or none: 0).
    offset_us = F.when(
        zone.rlike("^[+-]"),
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (_part(zone, 2, 2) * 3600 + _part(zone, 5, 2) * 60).cast("long")
        * F.lit(1_000_000),
    ).otherwise(F.lit(0).cast("long"))
    wall = F.try_make_timestamp(
        _part(raw, 1, 4),
        _part(raw, 6, 2),
        _part(raw, 9, 2),
        _part(raw, 12, 2),
        _part(raw, 15, 2),
        secs,
        F.lit("UTC"),
    )
    # make_timestamp would roll second 60 over into the next minute; it is not a valid time.
    valid_text = raw.rlike(ISO_TEXT) & (_part(raw, 18, 2) < 60)
    instant_us = F.unix_micros(wall) - offset_us
    in_span = instant_us.between(F.lit(MIN_EPOCH_MS * 1000), F.lit(MAX_EPOCH_MS * 1000 + 999))
    from_text = F.when(valid_text & in_span, F.timestamp_micros(instant_us))
    return F.coalesce(from_millis, from_text)
