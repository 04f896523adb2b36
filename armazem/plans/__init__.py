"""Whole jobs composed from the operators: loads, reports and queries."""
