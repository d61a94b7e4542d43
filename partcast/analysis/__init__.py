"""Exploratory data analysis before forecasting: audits, demand patterns and part similarity."""
