"""Forecasts of run durations, failures and file arrivals, for capacity planning."""
