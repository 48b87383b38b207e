"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark: counts and corrections must be processed however late they arrive.
"""

from tallycast.streaming.counts import CountAudit, LatestCounts, SeatTally
from tallycast.streaming.forecast import LiveForecast
from tallycast.streaming.job import StreamJob
from tallycast.streaming.monitoring import ClassAccuracy
from tallycast.streaming.sheets import SheetIngest

__all__ = [
    "ClassAccuracy",
    "CountAudit",
    "LatestCounts",
    "LiveForecast",
    "SeatTally",
    "SheetIngest",
    "StreamJob",
]
