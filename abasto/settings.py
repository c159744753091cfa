"""Business defaults. Most can be overridden through job keyword arguments."""

from datetime import datetime
from decimal import Decimal

# Default as-of time. Jobs never read the system clock, so reruns are deterministic.
AS_OF = datetime(2026, 6, 30, 12, 0)

DEFAULT_LIST = "P1"
DEFAULT_UNIT = "00001"
DEFAULT_TAX_RATE = Decimal("0.12")
CURRENCY_SIGN = "Q"

PAGE_SIZE = 5
MAX_HIERARCHY_DEPTH = 10
HISTORY_MONTHS = 12
MAX_RECOMMENDATIONS = 5
MAX_SESSION_MESSAGES = 30
CART_LIFETIME_DAYS = 7

# Number of most recent days held out to evaluate purchase and intent predictions, respectively.
HOLDOUT_DAYS = 90
INTENT_HOLDOUT_DAYS = 7
# The chat jobs train on labeled messages and questions from before this time.
TRAINING_CUTOFF = datetime(2026, 6, 23)
