"""Forecast the consumption of a whole parts catalogue on Spark, and backtest the forecasts."""

import sys

from pyspark import cloudpickle

from partcast.settings import DayRange, Eligibility, Timeline

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow but not partcast.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DayRange", "Eligibility", "Timeline"]
