"""Labels and thresholds for the business rules. Jobs use the thresholds as keyword defaults."""

import os
from datetime import date

# Set this environment variable to an ISO date such as 2024-12-31 to override the current date and
# make reruns of a whole schedule reproducible.
TODAY_VARIABLE = "STUBLINE_TODAY"

# Code-list labels used by metrics and rules.
VIP_FEES = ("VIP", "VVIP")
MUSIC_TYPES = ("Musician", "Singer")
MUSICIAN = "Musician"
ORCHESTRA = "Orchestra"
SECURITY = "Security"
INJURY = "Injury"
UNCOUNTED_GENDERS = ("Male", "Female")

# Business rule thresholds.
ADULT_AGE = 18
VIP_AGE = 21
MUSICIAN_SECURITY_STAFF = 7
EXTRA_SECURITY_STAFF = 14
ATTENDANCE_THRESHOLD = 30

# A seller's injury ratio covers events that begin before this date.
INJURY_RATIO_CUTOFF = date(2010, 1, 1)

# Events that ended before this date are eligible for archiving.
ARCHIVE_CUTOFF = date(2010, 1, 1)

# Models train on data before this date and score later data.
TRAINING_CUTOFF = date(2020, 1, 1)

# Sentinel value that sign-up forms store for a missing birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def audit_date(as_of: date | None = None) -> date:
    """Return the reference date for ages: ``as_of``, else the environment override, else today."""
    override = os.environ.get(TODAY_VARIABLE)
    return as_of or (date.fromisoformat(override) if override else date.today())
