"""Calendar dates and receive windows computed from instants.

All functions work on the instant itself, so results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MICRO_BATCH_SECONDS, SERVICE_TIME_ZONE

_MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column, zone: str = SERVICE_TIME_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` (daylight saving applied)."""
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def window_start(ts: Column, seconds: int = MICRO_BATCH_SECONDS) -> Column:
    """Start of the ``seconds``-long window holding ``ts``, aligned to the Unix epoch."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
