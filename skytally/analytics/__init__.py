"""Analyses of the fact table: dimensions, trends, profiles, anomalies, comparisons and weather systems.

Time-series analyses first aggregate each location's history to one row per hour or day. This bounds
window partition sizes by the time span, regardless of polling frequency.
"""
