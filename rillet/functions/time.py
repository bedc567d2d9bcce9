"""Time flooring on microsecond epochs, exact for any boundary width."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def batch_start(ts: Column | str = "timestamp", seconds: int = 4) -> Column:
    """Start of the arrival batch of a record (4-second batches by default)."""
    return floor_time(ts, seconds)


def millis_to_timestamp(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c)


def millis_between(later: Column, earlier_ms: Column) -> Column:
    """``later`` (a timestamp) minus ``earlier_ms`` (epoch milliseconds), in whole ms."""
    return F.floor(F.unix_micros(later) / 1000) - earlier_ms
