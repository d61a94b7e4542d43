"""Rerunnable end-to-end batch jobs that chain the operators and write their results."""
