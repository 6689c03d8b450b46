"""DataFrame operators: staging, marts, data tests, windows, alerts, checks,
drift, scoring and history queries."""
