"""Analyses beyond the standard reports: revenue, customers, marketing and operations."""
