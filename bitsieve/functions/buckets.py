"""Rating buckets: a rating rounded half up to an integer from 1 to 10.

The column functions take the names of their input columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

BUCKETS = range(1, 11)
_ALL_BUCKETS_SQL = f"sequence({BUCKETS[0]}, {BUCKETS[-1]})"


def is_in_bucket_range(rating: str, buckets: range = BUCKETS) -> Column:
    """Return whether the rating rounds into ``buckets``, as a range predicate to allow pushdown."""
    return expr(f"{rating} >= {buckets[0] - 0.5} AND {rating} < {buckets[-1] + 0.5}")


def rating_to_bucket(rating: str) -> Column:
    """Round the exact rating half up: 6.5 gives 7, but 6.45 and 6.4999999 give 6."""
    return expr(f"try_cast(round({rating}) AS int)")


def all_buckets_array() -> Column:
    """Return an array of all buckets in ascending order."""
    return expr(_ALL_BUCKETS_SQL)


def bucket_to_bitmask(bucket: str) -> Column:
    """Encode the bucket as a single-bit mask, so that ``bit_or`` can aggregate a set of buckets."""
    return expr(f"shiftleft(1, {bucket})")


def bitmask_contains(bitmask: str, bucket: str) -> Column:
    """Return whether ``bitmask`` contains the bucket; a null bitmask is treated as empty."""
    return expr(f"bit_get({bitmask}, {bucket}) <=> 1")


def bitmask_to_buckets(bitmask: str) -> Column:
    """Decode ``bitmask`` into an ascending array of buckets."""
    return expr(f"filter({_ALL_BUCKETS_SQL}, each -> bit_get({bitmask}, each) = 1)")
