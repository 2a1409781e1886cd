"""Layer loads, the report run and the checks against DuckDB SQL."""

from __future__ import annotations

import pytest

from spokeyard.plans import checks, pipeline
from spokeyard.plans import pipeline_sql as Q
from tests.oracle import check

CASES = [
    (pipeline.init_tables, Q.INIT_TABLES_SQL),
    (pipeline.bronze_load, Q.BRONZE_LOAD_SQL),
    (pipeline.gold_build, Q.GOLD_BUILD_SQL),
    (pipeline.full_refresh, Q.FULL_REFRESH_SQL),
    (pipeline.report_run, Q.REPORT_RUN_SQL),
    (checks.check_schemas, Q.CHECK_SCHEMAS_SQL),
    (checks.check_row_counts, Q.CHECK_ROW_COUNTS_SQL),
    (checks.check_extremes, Q.CHECK_EXTREMES_SQL),
    (checks.check_control_total, Q.CHECK_CONTROL_TOTAL_SQL),
    (checks.run_assertions, Q.RUN_ASSERTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, odd_dir, job, sql):
    check(job(spark, odd_dir), odd_dir, sql, rel=1e-9)
