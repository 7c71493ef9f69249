"""Settings and defaults for backtests and Monte Carlo studies."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

VALUATION_DAY = date(2018, 3, 20)
REBUY_POLICIES = ("replace", "accumulate")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    start: date = date(2018, 3, 1)
    end: date = date(2018, 3, 31)


@dataclass(frozen=True)
class Rule:
    """The daily trading rule.

    A holding is sold in full once its return since purchase is at most ``stop_loss`` or lies in
    ``[0, gain_plateau]``. Each sale funds one replacement, drawn at random using ``seed``.

    ``on_rebuy`` controls what happens when a drawn ticker is already held. ``"replace"`` overwrites the existing
    holding and discards its value. ``"accumulate"`` sums the shares and resets the purchase date.
    """

    stop_loss: float = -0.1
    gain_plateau: float = 0.1
    seed: int = 42
    on_rebuy: str = "replace"

    def __post_init__(self) -> None:
        if not (math.isfinite(self.stop_loss) and math.isfinite(self.gain_plateau)):
            raise ValueError(
                f"thresholds must be finite, got {self.stop_loss} and {self.gain_plateau}"
            )
        if self.on_rebuy not in REBUY_POLICIES:
            raise ValueError(
                f"on_rebuy must be one of {REBUY_POLICIES}, got {self.on_rebuy!r}"
            )


@dataclass(frozen=True)
class Study:
    """A Monte Carlo study: ``n_trials`` simulations of a portfolio that starts with ``shares`` of each ticker."""

    tickers: tuple[str, ...] = ("QORVA", "XELDU", "ZANTI")
    period: Period = Period()
    rule: Rule = Rule()
    n_trials: int = 1000
    shares: float = 1.0

    def __post_init__(self) -> None:
        if self.n_trials < 1:
            raise ValueError(f"a study needs at least one trial, got {self.n_trials}")
        if not 0 < self.shares < math.inf:
            raise ValueError(
                f"opening shares must be positive and finite, got {self.shares}"
            )
