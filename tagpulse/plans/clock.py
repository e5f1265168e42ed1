"""The reporting clock used by jobs when no ``as_of`` is passed.

Reports are reproducible only with a fixed clock, so jobs take ``as_of`` and
default to the close of the reporting window of the bundled tables,
2024-01-31 00:00:00 UTC.  Pass ``as_of=periods.now_utc()`` for live use.
"""

from datetime import datetime, timezone

REPORT_AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)
