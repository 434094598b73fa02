"""Default values for the jobs' date parameters.

They are pinned to the end of 2025 rather than the run date, so that reruns are reproducible.
A scheduler passes its own dates.
"""

from datetime import datetime

PERIOD_END = datetime(2026, 1, 1)
CAMPAIGN_START = datetime(2026, 1, 5, 9)
SEND_TIMES = (PERIOD_END, datetime(2026, 1, 8), datetime(2026, 1, 15))
LAST_CACHE_MERGE = datetime(2025, 12, 16)
LAST_CRM_EXPORT = datetime(2025, 12, 1)
TRAINING_END = datetime(2025, 10, 1)
STALE_BEFORE = datetime(2025, 7, 1)
