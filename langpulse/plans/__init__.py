"""Metric and report plans over cleaned tables."""
