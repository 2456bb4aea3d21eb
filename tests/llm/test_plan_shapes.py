"""Check the corpus queries' intermediate and final physical plans for disallowed operators."""

import re

import pytest

from airledger.llm import queries
from tests.compare import get_physical_plan
from tests.recording import PlanRecorder


@pytest.mark.parametrize("query", [queries.line_dedup, queries.url_filter])
def test_native_queries_have_no_python_udfs_or_cross_joins(spark, data, query):
    with PlanRecorder() as recorder:
        plans = recorder.start()
        plans.append(get_physical_plan(query(spark, data["sf0.001"])))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
