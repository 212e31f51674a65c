"""Run parameters shared by the jobs.

Every job takes its clock explicitly so that a rerun over the same landed data
gives the same rows. ``as_of`` is "today" in the reporting zone: the day still
being collected, so the scan ends the day before it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from zoneinfo import ZoneInfo

# Reporting time zone of the warehouse; load stamps are wall times here.
REPORTING_ZONE = "America/Toronto"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one run.

    as_of: today's date in the reporting zone. ``None`` means the current
        date there.
    top_n: brands kept per topic and metric when ranking.
    lookback_days: length of the ranking window, ending at the scan end.
    load_ts: wall-clock load stamp in the reporting zone; ``None`` means now.
    reporting_zone: IANA zone of dates and load stamps.
    instagram_lookups: whether Instagram posts join the author worklist.
    """

    as_of: dt.date | None = None
    top_n: int = 20
    lookback_days: int = 30
    load_ts: dt.datetime | None = None
    reporting_zone: str = REPORTING_ZONE
    instagram_lookups: bool = True

    def today(self) -> dt.date:
        if self.as_of is not None:
            return self.as_of
        return dt.datetime.now(ZoneInfo(self.reporting_zone)).date()

    def scan_end(self) -> dt.date:
        """Last complete day: the day before ``as_of``."""
        return self.today() - dt.timedelta(days=1)

    def lookback_start(self) -> dt.date:
        """First day of the ranking window that ends at the scan end."""
        return self.scan_end() - dt.timedelta(days=self.lookback_days - 1)

    def stamp(self) -> dt.datetime:
        """Naive wall-clock load stamp in the reporting zone."""
        if self.load_ts is not None:
            return self.load_ts
        now = dt.datetime.now(ZoneInfo(self.reporting_zone))
        return now.replace(tzinfo=None, microsecond=0)

    def with_as_of(self, as_of: dt.date) -> RunSettings:
        return replace(self, as_of=as_of)


def iso(day: dt.date) -> str:
    return day.isoformat()
