"""Generic DataFrame operators: temporal joins, keyed dedup, ids and series."""
