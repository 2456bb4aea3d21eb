"""Return type of the publishing jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame


class JobResult(NamedTuple):
    """A job's result rows, with callables that count its clean input rows and document entries.

    The counts are lazy because they may require another scan of the input.
    """

    answers: DataFrame
    count_clean_rows: Callable[[], int]
    count_entries: Callable[[], int]
