"""Business thresholds. Reports take them as keyword arguments and default to these values."""

from typing import NamedTuple

# Below this many covered lives, a single high-cost event makes the loss ratio unreliable.
MIN_LIVES = 30

# Loss ratios, in percent. Above HIGH_LOSS_PCT, growth is risky; above DEFICIT_PCT, cost exceeds revenue.
HIGH_LOSS_PCT = 90
DEFICIT_PCT = 100

# A month-over-month increase in cost per life above this percentage triggers an alert.
COST_RISE_PCT = 10


class Thresholds(NamedTuple):
    """Alert thresholds shared by all reports in a publishing job."""

    min_lives: int = MIN_LIVES
    loss_pct: float = HIGH_LOSS_PCT
    rise_pct: float = COST_RISE_PCT
