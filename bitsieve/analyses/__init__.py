"""Analyses built on the operators: accuracy, tuning, drift, cardinality and lookup serving."""
