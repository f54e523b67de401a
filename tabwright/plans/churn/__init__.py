"""Subscriber churn analysis and prediction."""
