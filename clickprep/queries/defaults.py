"""Fixed default run time and date ranges that keep queries reproducible."""

from datetime import datetime
from zoneinfo import ZoneInfo

from clickprep.hours import DEFAULT_ZONE, Hour

LOCAL_TZ = ZoneInfo(DEFAULT_ZONE)

RUN_TIME = datetime(2024, 3, 7, 0, 30, tzinfo=LOCAL_TZ)
LOAD_HOUR = Hour.containing(RUN_TIME).key

# Inclusive date ranges of the labeled history and the billing statistics.
HISTORY_DAYS = (20240219, 20240303)
BILLING_DAYS = (20240219, 20240306)

# Models are trained on data through this day and evaluated on later days.
LAST_TRAINING_DAY = 20240301
