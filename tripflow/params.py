"""Job parameters and fixed vocabulary of the trip-flow jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Index names the two document families are published to.
STATE_INDEX = "nyc-state"
ANOMALY_INDEX = "nyc-anomaly"

# Wire format of event times and of every time written into a document.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Start/stop codes of a trip end.
DEPARTURE = 0
ARRIVAL = 1

# Reasons a feed record is rejected, in the order the checks run.
REJECT_REASONS = ("null", "header", "arity", "unknown_location", "malformed", "out_of_range")

# The four flow measures, in document order.
MEASURES = (
    "arrivals_count",
    "departures_count",
    "arriving_people_count",
    "departing_people_count",
)


@dataclass(frozen=True)
class FlowParams:
    """Parameters of the cleansing and the two continuous queries.

    first_day / last_day: accepted UTC event days, both included.
    window_hours (D): sliding window size; windows slide by one hour.
    threshold (L): people; a window alerts when departing - arriving > L.
    header_prefix: feed lines starting with it are headers.
    watermark_delay: event-time watermark delay of the streaming jobs.
    on_error: "drop" quarantines malformed records; "fail" stops the job
        at the first malformed record at a known location.
    """

    first_day: dt.date = dt.date(2018, 11, 1)
    last_day: dt.date = dt.date(2018, 12, 31)
    window_hours: int = 4
    threshold: int = 5000
    header_prefix: str = "event_type"
    watermark_delay: str = "6 seconds"
    watermark_delay_ms: int = 6000
    on_error: str = "drop"

    def with_(self, **changes) -> "FlowParams":
        values = {**self.__dict__, **changes}
        return FlowParams(**values)


DEFAULT = FlowParams()
