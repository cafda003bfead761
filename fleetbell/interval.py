"""Human-readable time intervals, such as '90 minutes', '7 days' or '1 month'."""

from __future__ import annotations

import re
from dataclasses import dataclass

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
MONTHS_PER_UNIT = {"month": 1, "year": 12}

# Both patterns behave the same in Python and Spark, and expect lowercase input.
UNIT_PATTERN = "(second|minute|hour|day|month|year)s?"
INTERVAL_PATTERN = rf"[ \t\r\n]*([0-9]{{1,5}}) {UNIT_PATTERN}[ \t\r\n]*"


@dataclass(frozen=True)
class Interval:
    """A whole number of seconds, minutes, hours, days, months or years; ``unit`` is singular."""

    value: int
    unit: str

    def __post_init__(self) -> None:
        if self.value < 0 or self.unit not in SECONDS_PER_UNIT | MONTHS_PER_UNIT:
            raise ValueError(f"not a valid interval: {self.value} {self.unit}")

    @classmethod
    def parse(cls, text: str) -> Interval:
        """Parse an interval string. Invalid input raises, so a typo is not mistaken for an empty result."""
        match = re.fullmatch(INTERVAL_PATTERN, text, re.ASCII | re.IGNORECASE)
        if not match:
            raise ValueError(
                f"{text!r} is not an interval in seconds, minutes, hours, days, months or years"
            )
        return cls(int(match[1]), match[2].lower())

    @property
    def seconds(self) -> int:
        """The duration in seconds. Raises for months and years, which have no fixed length."""
        if self.unit not in SECONDS_PER_UNIT:
            raise ValueError(f"{self} has no fixed length")
        return self.value * SECONDS_PER_UNIT[self.unit]

    def floor(self, unix_seconds: int) -> int:
        """Round ``unix_seconds`` down to a multiple of this interval."""
        return unix_seconds - unix_seconds % self.seconds

    def __str__(self) -> str:
        return f"{self.value} {self.unit}{'' if self.value == 1 else 's'}"
