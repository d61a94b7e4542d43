"""Forecast evaluation: additional error metrics, model comparisons and robustness checks."""
