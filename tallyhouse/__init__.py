"""Spark jobs for an online shop's subscription analytics.

Builds a layered warehouse from raw users, orders, products, inventory and page events, with reports
on recurring revenue, churn, retention and lifetime value. See the README for an overview.
"""

__version__ = "0.1.0"
