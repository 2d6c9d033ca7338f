"""Default timestamps and log sequence numbers (LSNs) for jobs.

Reports never read the system clock implicitly, so reruns over the same tables are deterministic.
Scheduled runs pass their own values, e.g. `--as-of now`. All timestamps are timezone-naive UTC.
"""

from datetime import datetime

# Cutoff times for changes ingested into the raw tables and for changes received by the broker.
LANDED_AS_OF = datetime(2025, 4, 30, 12)
BROKER_AS_OF = datetime(2025, 5, 7, 12)

# CDC start time and the start of each subsequent month.
CAPTURE_START = datetime(2025, 1, 1)
MONTH_STARTS = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))
CURRENT_MONTH = MONTH_STARTS[-1]

# Batch boundaries for replaying the broker log.
DELIVERY_STARTS = (datetime(2025, 5, 2), datetime(2025, 5, 4), datetime(2025, 5, 6))

# Timestamp and LSN of the full dump of the source tables.
DUMP_TAKEN_AT = datetime(2025, 4, 15)
DUMP_LSN = 900_000_000_000_000
