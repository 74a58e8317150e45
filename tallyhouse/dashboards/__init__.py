"""Datasets for the dashboard pages.

Each function takes a gold report, so only the final tile or chart data leaves the cluster.
"""
