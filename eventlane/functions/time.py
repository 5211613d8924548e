"""Event-time parsing.

An event's `timestamp` is ISO-8601 text: `yyyy-MM-ddTHH:mm:ss`, an optional
fraction of one to six digits, then `Z`, `+HH:mm`, `-HH:mm` or nothing (read as
UTC).  Anything else, including impossible dates and times such as February 30
or hour 24, gives null: the event is kept, with an unknown time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    "(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
)


# Parse format for the accepted shapes; the pattern above has already fixed the exact syntax.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def parse_event_time(text) -> Column:
    """TIMESTAMP for ISO text in the accepted forms, else null.

    The regular expression admits only the accepted spellings; the datetime
    parser then rejects impossible values (February 30, hour 24, second 60,
    offsets beyond 18 hours).  Text without an offset is read in the session
    time zone, which eventlane.configure sets to UTC.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = F.coalesce(t.rlike(EVENT_TIME_PATTERN), F.lit(False))
    return F.when(ok, F.try_to_timestamp(t, F.lit(EVENT_TIME_FORMAT)))
