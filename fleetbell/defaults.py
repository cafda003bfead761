"""Default settings for the fleet. Each job exposes the settings it uses as parameters."""

from datetime import UTC, date, datetime

from fleetbell.interval import Interval

# Default alert rule: keywords, lookback window, poll interval and display time zone.
OUTAGE_KEYWORDS = ("interrupted", "Electricity supply", "Water supply")
LOOKBACK = Interval(1, "hour")
POLL_INTERVAL = Interval(30, "minute")
DISPLAY_TIMEZONE = "Asia/Kolkata"

# How much downtime the first catch-up run backfills, and the longest lookback a compacted ledger must support.
CATCH_UP_WINDOW = Interval(1, "day")
LEDGER_RETENTION = Interval(7, "day")

# The keyword that closes an outage, how late it may arrive, and the inactivity gap that starts a new episode.
ALL_CLEAR_KEYWORD = "restored"
MAX_OUTAGE_DURATION = Interval(48, "hour")
EPISODE_GAP = Interval(2, "hour")
# Maximum time gap for matching a notice without a ticket to an outage at the same location.
OUTAGE_GAP = Interval(6, "hour")

# Default search, as raw user input.
SEARCH_KEYWORDS = "interrupted, Water_supply ,power%cut"
SEARCH_INTERVAL = "7 days"

# Default digest. The interpreter is watched because upgrading it resets its permission to read the inbox.
WATCH_TERM = "php"
DIGEST_TITLE = "The following packages were updated:"
WATCH_NOTE = "Renew disk access for php."
# A poll within this window after such an upgrade shows whether the alert job still works.
BLACKOUT_WINDOW = Interval(24, "hour")

# First poll and end of the reporting period. Reports default to fixed timestamps so reruns are reproducible.
FIRST_POLL = datetime(2024, 1, 1, 0, 30, tzinfo=UTC)
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
LAST_DAY = date(2024, 1, 30)
# Models are trained on data before this cutoff and evaluated on the last week of the period.
TRAINING_END = datetime(2024, 1, 24, tzinfo=UTC)

# Webhook URL for test runs. The domain is reserved and never resolves.
TEST_WEBHOOK_URL = "https://webhook.invalid/trial"
