"""Relational jobs: staging, time series, account metrics, reports and checks."""
