"""Metrics, checks, load audits and models over the event log, as DataFrame functions."""
