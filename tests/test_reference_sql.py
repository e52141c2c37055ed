"""Every query with reference SQL gives the same rows as that SQL run by DuckDB."""

import pytest

from churnkit.plans import building_blocks, cohort, incremental, io, jobs, lifecycle, model, profile, report, retention, text
from churnkit.plans.oracle import oracle_queries
from churnkit.testing import compare

MODULES = [report, cohort, text, profile, io, jobs, incremental, model, lifecycle, building_blocks, retention]
ORDERED = {"top_reasons", "monthly_churn", "term_frequencies", "top_keywords", "top_primary_reasons", "retained_accounts", "churn_reason_transitions"}


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    problems = compare(_query(name)(spark, data_dir), oracle_queries()[name], data_dir, ordered=name in ORDERED)
    assert not problems, problems
