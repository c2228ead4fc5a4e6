"""Grouped Bloom filters on Spark: size, build, merge, store, probe and audit them as tables."""

import sys

from pyspark import cloudpickle

from bitsieve.model import InvalidInput
from bitsieve.operators.audit import audit, false_positive_counts, false_positive_rates
from bitsieve.operators.build import (
    build_filters,
    build_partial_filters,
    filters_for,
    with_slices,
)
from bitsieve.operators.counting import count_by_group
from bitsieve.operators.merge import merge_filters
from bitsieve.operators.probe import Sieve, might_contain, probe_other_groups
from bitsieve.operators.sizing import size_filters
from bitsieve.sources.filter_table import load_filters, save_filters
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.ratings_tsv import read_ratings_tsv

__all__ = [
    "InvalidInput",
    "Quarantine",
    "Sieve",
    "audit",
    "build_filters",
    "build_partial_filters",
    "count_by_group",
    "false_positive_counts",
    "false_positive_rates",
    "filters_for",
    "load_filters",
    "merge_filters",
    "might_contain",
    "probe_other_groups",
    "read_ratings_tsv",
    "save_filters",
    "size_filters",
    "with_slices",
]

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
