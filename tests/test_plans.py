"""Physical plan properties the jobs rely on at scale."""

import pytest

from formtally.operators import roster as R
from formtally.plans import jobs, reports
from formtally.sources.tables import load_tables


def report(spark, folder, profile):
    t = load_tables(spark, folder)
    if profile == "sparse":
        return reports.report_sparse(t, R.drop_blank_inn(t.roster).dropDuplicates(["inn"]))
    return {"dense": reports.report_dense, "keyed": reports.report_keyed}[profile](t, t.roster, "2024-03-01", "2024-06-01")


def formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().toString()


@pytest.mark.parametrize("profile", ["dense", "keyed"])
def test_window_filter_reaches_the_scan(spark, sf001, profile):
    plan = formatted(report(spark, sf001, profile))
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,2024-03-01)" in plan \
        or "GreaterThanOrEqual(period,2024-03-01), LessThan(period,2024-06-01)" in plan


@pytest.mark.parametrize("profile", ["dense", "keyed", "sparse"])
def test_no_python_in_report_plans(spark, sf001, profile):
    plan = formatted(report(spark, sf001, profile))
    assert "HashAggregate" in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", ["metric_long_a", "last_value_per_cell", "submission_latency", "outlier_cells"])
def test_no_python_in_job_plans(spark, sf001, job):
    plan = formatted(getattr(jobs, job)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = formatted(jobs.claims_by_quarter(spark, sf001))
    assert "ReadSchema: struct<companyId:bigint,period:date,field13:decimal(18,2)>" in plan


def test_no_cartesian_products(spark, sf001):
    plans = {profile: report(spark, sf001, profile) for profile in ("dense", "keyed", "sparse")}
    plans |= {job: getattr(jobs, job)(spark, sf001) for job in ("company_metric_rank", "parent_rollup_claims")}
    for job, df in plans.items():
        plan = formatted(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = formatted(jobs.top_companies_by_claims(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_packed_metrics_carry_no_names(spark, sf001):
    cells = reports.packed_keyed(load_tables(spark, sf001), load_tables(spark, sf001).roster, "2024-03-01", "2024-06-01")
    assert cells.schema["metrics"].dataType.simpleString() == "array<double>"
