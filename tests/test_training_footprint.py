"""Tests for training overhead: collected results and Python worker memory usage."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from panelcast.functions.arrays import spool_results


def test_spool_results_consumes_input_before_yielding_with_bounded_memory():
    numbers = iter(range(40))
    tracemalloc.start()
    try:
        results = spool_results(np.full(2**17, number) for number in numbers)
        assert next(results)[0] == 0 and next(numbers, None) is None
        assert [result[-1] for result in results] == list(range(1, 40))
        assert tracemalloc.get_traced_memory()[1] < 8 * 2**20
    finally:
        tracemalloc.stop()
