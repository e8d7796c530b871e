"""Reporting datasets for the dashboard, finance and analysts."""
