"""Default model settings."""

from datetime import date

# Default reporting date for the named queries.
RUN_DATE = date(2019, 7, 29)

# Lookback window lengths, in days.
WEEK_DAYS = 7
MONTH_DAYS = 30
QUARTER_DAYS = 90

# Minimum support: a book is "supported", and included in the model, once it has this many distinct readers.
MIN_READERS = 10

# Number of neighbours per book and number of recommendations per reader.
N_NEIGHBOURS = 20
LIST_LENGTH = 10

# Values of the log's `userarea` field that identify a region class.
REGION_CLASSES = ("1", "2", "3")

SEED = 42
