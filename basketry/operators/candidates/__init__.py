"""Normalise, truncate, merge and cap the proposals of multiple rules into one candidate table."""
