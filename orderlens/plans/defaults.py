"""Default dates that make jobs reproducible when run without arguments.

They correspond to the close of the first half of 2024. Scheduled runs pass their own values.
"""

from datetime import date, datetime

REFERENCE_TIME = datetime(2024, 7, 1, 6)
FIRST_TRADING_DAY = date(2024, 1, 1)
# Rows loaded before this cutoff are treated as historical data; later rows as new data.
HISTORY_CUTOFF = datetime(2024, 5, 1)
# Jobs that compare two runs use the rows loaded before this time as the earlier run's input.
PREVIOUS_CLOSE = datetime(2024, 6, 1)
