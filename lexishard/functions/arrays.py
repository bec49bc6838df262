"""Column expressions for token id arrays and numeric vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def tail(values: Column | str, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(
        values, F.greatest(F.array_size(values) - count + 1, F.lit(1)), count
    )


def count_occurrences(values: Column | str, value: int) -> Column:
    """Count the elements equal to ``value``."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def clamp_negative_ids(token_ids: Column | str) -> Column:
    """Replace negative token ids with 0."""
    return F.transform(token_ids, lambda token_id: F.greatest(token_id, F.lit(0)))


def valid_id_or_zero(token_id: Column, vocab_size: int) -> Column:
    """Return the token id if it is in ``[0, vocab_size)``, otherwise 0."""
    return F.when(token_id.between(0, vocab_size - 1), token_id).otherwise(0)


def one_hot(index: Column, size: int) -> Column:
    """Return a one-hot vector of length ``size`` with 1.0 at ``index``."""
    return F.array_insert(
        F.array_repeat(F.lit(0.0), size - 1), index.cast("int") + 1, F.lit(1.0)
    )


def total(vector: Column | str) -> Column:
    """Sum the elements in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def sum_of_squares(vector: Column | str) -> Column:
    """Sum the squared elements in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf
