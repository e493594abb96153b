"""Business rules shared across jobs."""

from datetime import timedelta

# An event is accepted if its event time is within these inclusive bounds of its arrival time.
MAX_CLOCK_LEAD = timedelta(hours=1)
MAX_EVENT_AGE = timedelta(days=90)

# Retention periods for accepted event IDs (for deduplication) and for events in hot storage.
DEDUP_HOURS = 48
RETAIN_MONTHS = 12

# Inactivity longer than SESSION_GAP ends a session; a user inactive for LAPSE_DAYS has lapsed.
SESSION_GAP = timedelta(minutes=30)
LAPSE_DAYS = 30

# Offsets from a user's first day at which day-N retention is measured.
RETENTION_DAY_OFFSETS = (1, 7)

# Event names with business meaning, and their order in the funnel.
SIGNUP = "signup"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
FUNNEL_STEPS = (SIGNUP, ADD_TO_CART, PURCHASE)

# Supported tenant subscription plans.
PLAN_TYPES = ("free", "pro", "enterprise")
DEFAULT_PLAN = "free"
