"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day: four-digit year, month and day of
# one or two digits ('2026-03-09' and '2026-3-9' are both accepted).
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_local_date(text: Column | str) -> Column:
    """Read text written as year-month-day as a date, else NULL.

    The shape is checked first, because a plain cast also accepts '2026-03'
    (as 1 March) or trailing times. ``try_cast`` then rejects impossible days
    such as 30 February without failing under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(YMD_PATTERN), t.try_cast("date"))


def leading_local_date(text: Column | str) -> Column:
    """The date written at the start of a local timestamp text.

    Takes the part before the first 'T' or space and reads it with
    :func:`strict_local_date`, so '2026-03-10T18:00:00-06:00' is 10 March in
    any session time zone: the offset is never applied.
    """
    t = _col(text)
    return strict_local_date(F.split(t, "[T ]", 2).getItem(0))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone.

    Works on the instant's microseconds since the epoch, so no time zone
    conversion is involved.
    """
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date.

    ``dayofweek`` counts Sunday as 1, so ``(dayofweek + 5) % 7`` is the number
    of days since Monday.
    """
    c = _col(d)
    return F.date_sub(c, F.pmod(F.dayofweek(c) + F.lit(5), F.lit(7)))


def fetched_on(ts: Column | str, first: dt.date, last: dt.date | None = None) -> Column:
    """True for instants whose UTC date lies from ``first`` to ``last``.

    Written as a half-open range on the timestamp itself, with bounds given
    as UTC instants, so Parquet row-group statistics (and partition pruning
    on a timestamp-derived layout) can skip the rest of the table.
    """
    last = first if last is None else last
    start = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))
