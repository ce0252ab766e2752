"""Generic DataFrame operators: classification, lookups, set operations, report aggregates."""
