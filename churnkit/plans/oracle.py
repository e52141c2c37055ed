"""All reference SQL, keyed by query name."""

from __future__ import annotations

from churnkit.plans.building_blocks_sql import BUILDING_BLOCKS_SQL
from churnkit.plans.cohort_sql import COHORT_SQL
from churnkit.plans.incremental_sql import INCREMENTAL_SQL
from churnkit.plans.lifecycle_sql import LIFECYCLE_SQL
from churnkit.plans.profile_sql import PROFILE_SQL
from churnkit.plans.report_sql import REPORT_SQL
from churnkit.plans.retention_sql import RETENTION_SQL
from churnkit.plans.text_sql import TEXT_SQL


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for part in (REPORT_SQL, COHORT_SQL, TEXT_SQL, PROFILE_SQL, INCREMENTAL_SQL, LIFECYCLE_SQL, BUILDING_BLOCKS_SQL, RETENTION_SQL):
        out.update(part)
    return out
