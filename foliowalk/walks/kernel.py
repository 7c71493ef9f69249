"""Vectorized NumPy kernel that simulates a batch of walks one day at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foliowalk.functions.rule import GAIN_PLATEAU, STOP_LOSS
from foliowalk.operators.vectors import to_numpy
from foliowalk.storage.workspace import materialize
from foliowalk.walks.layout import (
    DISPLACED_BY,
    LOT_SCHEMA,
    PATH_SCHEMA,
    STOPPED,
    WalkResult,
)

# In a ``BatchMarket``, a lot's ticker is ``tickers[code]`` and its price at a day index is ``price(origin, day)``.
_LOT_DTYPE = np.dtype(
    [
        ("walk", "int64"),
        ("code", "int64"),
        ("origin", "int64"),
        ("purchase_date", "datetime64[D]"),
        ("purchase_price", "float64"),
        ("shares", "float64"),
        ("bought_shares", "float64"),
        ("price", "float64"),
    ]
)
_MEASURES = ("value", "cash", "n_holdings", "n_sales", "n_merges", "opening_wealth")


class BatchMarket(NamedTuple):
    """Market data for one batch of walks. ``price(origins, day)`` returns NaN for missing prices.

    Priced tickers are assigned codes in binary sort order.
    ``draw(walks, slots, day)`` returns the code and origin of the ticker drawn for each slot.
    """

    days: np.ndarray
    tickers: pa.Array
    price: Callable[[np.ndarray, int], np.ndarray]
    opening: np.ndarray
    draw: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def make_lots(**fields: np.ndarray | pa.Array) -> np.ndarray:
    """Build a structured array of lots from the given fields."""
    lots = np.zeros(len(fields["walk"]), _LOT_DTYPE)
    lots["bought_shares"] = np.nan
    for name, values in fields.items():
        lots[name] = np.asarray(values)
    return lots


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


class WalkBatch:
    """Simulation state for a batch of walks: arrays with one element per walk, and one flat array of all lots."""

    def __init__(
        self, walks: pa.RecordBatch, market: BatchMarket, on_rebuy: str
    ) -> None:
        self.walks = walks
        self.supply = market
        self.on_rebuy = on_rebuy
        self.size = walks.num_rows
        self.stop_loss = to_numpy(walks["stop_loss"])
        self.gain_plateau = to_numpy(walks["gain_plateau"])
        self.first_day = np.searchsorted(market.days, to_numpy(walks["start_date"]))
        self.first_trade = np.searchsorted(
            market.days, to_numpy(walks["start_date"]), side="right"
        )
        self.last_day = (
            np.searchsorted(market.days, to_numpy(walks["end_date"]), side="right") - 1
        )

        self.cash = to_numpy(walks["cash"])
        self.stopped = to_numpy(walks["cash"].is_null()).copy()
        self.value, self.opening_wealth = np.zeros((2, self.size))
        self.n_holdings, self.n_merges = np.zeros((2, self.size), "int32")
        self.n_sales = np.zeros(self.size, "int64")
        self.lots = np.empty(0, _LOT_DTYPE)
        self.exits: dict[str | None, np.ndarray] = {}

    def paths(self) -> Iterator[pa.RecordBatch]:
        """Run the simulation and yield one row per walk and day."""
        for day, active in self._run():
            yield self._path_rows(day, np.flatnonzero(active))

    def outcomes(self) -> Iterator[pa.RecordBatch]:
        """Run the simulation and yield the final row of each walk."""
        for day, active in self._run():
            if (ending := active & (self.last_day == day)).any():
                yield self._path_rows(day, np.flatnonzero(ending))

    def lot_history(self) -> Iterator[pa.RecordBatch]:
        """Run the simulation and yield each lot when it exits the portfolio or its walk ends."""
        for day, _ in self._run():
            yield from self._exit_rows(day)

    def journal(self) -> Iterator[pa.RecordBatch]:
        """Run the simulation and yield the rows of all views. Each row has either a ``path`` or a ``lot``."""
        for day, active in self._run():
            walks = np.flatnonzero(active)
            path = self._path_rows(day, walks).to_struct_array()
            null_lots = pa.nulls(
                len(walks), pa.struct(self._lot_rows(day, self.lots[:0], None).schema)
            )
            yield pa.record_batch(
                {
                    "path": path,
                    "lot": null_lots,
                    "is_outcome": self.last_day[walks] == day,
                }
            )
            for lots in self._exit_rows(day):
                null_paths = pa.nulls(len(lots), path.type)
                is_outcome = np.zeros(len(lots), bool)
                yield pa.record_batch(
                    {
                        "path": null_paths,
                        "lot": lots.to_struct_array(),
                        "is_outcome": is_outcome,
                    }
                )

    def _exit_rows(self, day: int) -> Iterator[pa.RecordBatch]:
        for reason, lots in self.exits.items():
            reported = (
                lots[self.first_day[lots["walk"]] < day] if reason == STOPPED else lots
            )
            if len(reported):
                yield self._lot_rows(day, reported, reason)

    def _run(self) -> Iterator[tuple[int, np.ndarray]]:
        """Simulate each day in order, then yield its index and a mask of the walks whose period includes it."""
        is_runnable = ~self.stopped & (self.first_day <= self.last_day)
        opening = self.supply.opening
        opening = opening.take(
            np.lexsort(
                (
                    opening["code"],
                    opening["purchase_date"].astype("int64"),
                    opening["walk"],
                )
            )
        )
        opening_day = np.where(is_runnable, self.first_day, -1)[opening["walk"]]
        for day in range(self.first_day.min(), self.last_day.max() + 1):
            active = (self.first_day <= day) & (day <= self.last_day)
            if not active.any():
                continue
            self.lots = np.concatenate(
                [self.lots, opening.compress(opening_day == day)]
            )
            self.lots["price"] = self.supply.price(self.lots["origin"], day)
            self.stopped[self.lots["walk"][np.isnan(self.lots["price"])]] = True
            self._remove(self.stopped[self.lots["walk"]], STOPPED)
            sold = self._sell(day)
            if len(sold):
                self._buy(day, self._count(sold), self._worth(sold))
            self.value, self.n_holdings = self._worth(self.lots), self._count(
                self.lots
            ).astype("int32")
            self.opening_wealth = np.where(
                self.first_day == day, self.value + self.cash, self.opening_wealth
            )
            self._remove(self.last_day[self.lots["walk"]] == day, None)
            yield day, active
            self.exits.clear()

    def _count(self, lots: np.ndarray) -> np.ndarray:
        return np.bincount(lots["walk"], minlength=self.size)

    def _worth(self, lots: np.ndarray) -> np.ndarray:
        return np.bincount(
            lots["walk"], lots["shares"] * lots["price"], self.size
        ).astype("float64")

    def _remove(self, mask: np.ndarray, reason: str | None) -> np.ndarray:
        removed = self.exits[reason] = self.lots.compress(mask)
        if len(removed):
            self.lots = self.lots.compress(~mask)
        return removed

    def _sell(self, day: int) -> np.ndarray:
        walk = self.lots["walk"]
        purchase_price = self.lots["purchase_price"]
        ret = np.where(
            self.first_trade[walk] <= day,
            (self.lots["price"] - purchase_price) / purchase_price,
            np.nan,
        )
        hit_stop = ret <= self.stop_loss[walk]
        on_plateau = (ret >= 0) & (ret <= self.gain_plateau[walk])
        sold = np.concatenate(
            [
                self._remove(hit_stop, STOP_LOSS),
                self._remove(on_plateau[~hit_stop], GAIN_PLATEAU),
            ]
        )
        self.n_sales += self._count(sold)
        return sold

    def _buy(self, day: int, n_sold: np.ndarray, proceeds: np.ndarray) -> None:
        buyers, slots = repeat_indices(n_sold)
        codes, origins = self.supply.draw(buyers, slots, day)
        n_codes = len(self.supply.tickers)
        bought_keys, unique_idx = np.unique(buyers * n_codes + codes, return_index=True)
        bought = make_lots(
            walk=buyers[unique_idx], code=codes[unique_idx], origin=origins[unique_idx]
        )
        bought["purchase_date"] = self.supply.days[day]
        bought["purchase_price"] = bought["price"] = self.supply.price(
            bought["origin"], day
        )

        budget = (self.cash + proceeds) / np.maximum(n_sold, 1)
        bought["shares"] = bought["bought_shares"] = (
            budget[bought["walk"]] / bought["price"]
        )
        n_duplicate_draws = n_sold - self._count(bought)
        self.cash = np.where(
            n_duplicate_draws > 0,
            budget * n_duplicate_draws,
            np.where(n_sold > 0, 0.0, self.cash),
        )

        held_keys = self.lots["walk"] * n_codes + self.lots["code"]
        match_idx = np.minimum(
            np.searchsorted(bought_keys, held_keys), len(bought_keys) - 1
        )
        is_rebought = bought_keys[match_idx] == held_keys
        displaced = self._remove(is_rebought, DISPLACED_BY[self.on_rebuy])
        if self.on_rebuy == "accumulate":
            bought["shares"][match_idx[is_rebought]] += displaced["shares"]
            self.n_merges = self.n_merges + self._count(displaced).astype("int32")
        self.lots = np.concatenate([self.lots, bought])

    def _keys(self, walks: np.ndarray) -> dict[str, pa.Array]:
        return {
            name: self.walks[name].take(walks) for name in ("portfolio_id", "copy_id")
        }

    def _first_unpriced(self, walks: np.ndarray) -> pa.Array:
        """Return the first unpriced ticker in binary sort order for each walk that just stopped, otherwise null."""
        unpriced = self.exits[STOPPED][np.isnan(self.exits[STOPPED]["price"])]
        names = self.supply.tickers.take(unpriced["code"])
        sort_order = np.argsort(to_numpy(names))
        min_rank = np.full(self.size, len(names))
        np.minimum.at(min_rank, unpriced["walk"][sort_order], np.arange(len(names)))
        return names.take(sort_order).take(
            pa.array(min_rank[walks], mask=min_rank[walks] == len(names))
        )

    def _path_rows(self, day: int, walks: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                **self._keys(walks),
                "trade_date": np.full(len(walks), self.supply.days[day]),
                **{
                    name: pa.array(getattr(self, name)[walks], mask=self.stopped[walks])
                    for name in _MEASURES
                },
                "unpriced_ticker": self._first_unpriced(walks),
            }
        )

    def _lot_rows(
        self, day: int, lots: np.ndarray, reason: str | None
    ) -> pa.RecordBatch:
        still_held = np.full(len(lots), reason is None)
        return pa.record_batch(
            {
                **self._keys(lots["walk"]),
                "ticker": self.supply.tickers.take(lots["code"]),
                "purchase_date": np.ascontiguousarray(lots["purchase_date"]),
                "purchase_price": pa.array(lots["purchase_price"], from_pandas=True),
                "shares": lots["shares"],
                "bought_shares": pa.array(lots["bought_shares"], from_pandas=True),
                "exit_date": pa.array(
                    np.full(len(lots), self.supply.days[day]), mask=still_held
                ),
                "exit_price": pa.array(
                    lots["price"], mask=still_held | np.isnan(lots["price"])
                ),
                "reason": pa.repeat(
                    pa.scalar(reason, self.supply.tickers.type), len(lots)
                ),
            }
        )


View = Callable[[WalkBatch], Iterator[pa.RecordBatch]]


def build_views(
    compute_view: Callable[[View, str], DataFrame], stored: bool
) -> WalkResult:
    """Build the path, outcome and lot views, using ``compute_view`` to run the simulation for a view and schema."""
    if not stored:
        paths = compute_view(WalkBatch.paths, PATH_SCHEMA)
        outcomes = compute_view(WalkBatch.outcomes, PATH_SCHEMA)
        return WalkResult(
            paths, outcomes, compute_view(WalkBatch.lot_history, LOT_SCHEMA)
        )
    schema = f"path struct<{PATH_SCHEMA}>, lot struct<{LOT_SCHEMA}>, is_outcome boolean"
    journal = materialize(compute_view(WalkBatch.journal, schema))
    return WalkResult(
        paths=journal.where("path IS NOT NULL").select("path.*"),
        outcomes=journal.where("is_outcome").select("path.*"),
        lots=journal.where("lot IS NOT NULL").select("lot.*"),
    )
