"""Queries and jobs built from the operators: reports, trip joins, loads, checks."""
