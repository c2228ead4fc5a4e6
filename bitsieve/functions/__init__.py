"""Column functions for hashing, sizing formulas, bit layouts, rating buckets and UTC dates."""
