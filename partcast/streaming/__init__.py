"""Streaming jobs that incrementally update tables from movements, deliveries and submissions.

Rows can arrive months late and must still be counted, so no job uses a watermark. Small state is
kept in Spark's state store; state that grows with the movements is in tables partitioned by month.
"""
