"""Price tables, backtests, Monte Carlo studies and risk reports for stock portfolios on Apache Spark."""

import sys

from pyspark import cloudpickle

from foliowalk.settings import Period, Rule, Study

__all__ = ["Period", "Rule", "Study"]

# Pickle this package by value so that executors need NumPy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
