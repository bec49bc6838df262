from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from lexishard.cluster import create_local_df


def make_df(spark, rows, schema):
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_lines_df(spark, texts, file_id=1):
    rows = [(file_id, line_no, text) for line_no, text in enumerate(texts)]
    return make_df(spark, rows, "file_id bigint, line_no bigint, text string")


def as_tuples(rows):
    if isinstance(rows, DataFrame):
        return [tuple(row.values()) for row in rows.toArrow().to_pylist()]
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance.

    Floats and arrays are excluded from the sort key, so the other columns must determine the order.
    """

    def sort_key(row):
        return repr(
            [value for value in row if not isinstance(value, (float, list, np.ndarray))]
        )

    actual, expected = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_same_tensors(actual, expected):
    assert actual.architecture == expected.architecture
    for name, tensor in actual.tensors.items():
        np.testing.assert_array_equal(tensor, expected.tensors[name], err_msg=name)


def _values_match(found, wanted):
    if isinstance(found, (list, tuple)) and wanted is not None:
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
