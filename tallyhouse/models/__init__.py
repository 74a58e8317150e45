"""Warehouse models: functions that take DataFrames and return a DataFrame.

Each model is named after its function, whose parameters name its upstream raw tables and models.
``tallyhouse.plans.catalog`` defines how each model is materialized.
"""
