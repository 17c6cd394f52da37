"""Safe parsing of timestamps held as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A local date-time with a space or an ISO 'T' between date and time.
LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"


def parse_local_timestamp(c: Column | str) -> Column:
    """Text -> ``timestamp_ntz``; anything that is not a valid local
    'yyyy-MM-dd HH:mm:ss' (or with 'T') gives NULL and never raises.

    The pattern check rejects short forms that a plain cast would accept
    ('2017-2-3 1:00:00'); ``try_cast`` then rejects impossible dates such
    as February 30th without failing the job under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(LOCAL_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed.

    23:59 on one day to 00:01 on the next is 1 day. NULL if either is NULL.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(end), F.to_date(start))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end``, both local times without a zone.

    Independent of the session's time zone and its clock changes.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast(
        "decimal(18,6)").cast("double")
