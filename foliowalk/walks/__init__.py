"""Simulate portfolios under the trading rule. A *walk* is one simulation of one portfolio over a period.

Each day's holdings depend on the previous day's draws, so days must be processed sequentially. Portfolios are
independent, so Spark parallelizes across them, and :mod:`~foliowalk.walks.kernel` simulates them in batches.
The execution strategies differ in how they distribute prices to the portfolios.
:func:`~foliowalk.walks.market.prepare_market` selects one from measured data sizes, and all produce the same rows:

* A small price history is broadcast to every task (:mod:`~foliowalk.walks.broadcast`).
* For a larger history, a task receives only the days it needs and loads one at a time (:mod:`~foliowalk.walks.daily`).
* If a single day exceeds the broadcast limit, each portfolio is joined to the prices of every ticker it might hold
  (:mod:`~foliowalk.walks.joined`).
* A portfolio too large for one task is simulated day by day using only joins (:mod:`~foliowalk.walks.stepwise`).

:mod:`~foliowalk.walks.backtests`, :mod:`~foliowalk.walks.monte_carlo` and :mod:`~foliowalk.walks.reports` build
analyses on these simulations.
"""
