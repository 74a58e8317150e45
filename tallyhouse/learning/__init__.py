"""Machine learning on warehouse data: customer clustering, churn risk and revenue prediction."""
