import pytest

from stitchwork.plans import costing, payroll, production, reference_sql, reports

from .helpers import assert_matches_sql

QUERIES = {
    "fabric_cost": costing.fabric_cost,
    "batch_cost": costing.batch_cost,
    "stage_gate": production.stage_gate,
    "task_progress": production.task_progress,
    "batch_progress": production.batch_progress,
    "task_tab_counts": production.task_tab_counts,
    "my_tasks": production.my_tasks,
    "batch_tasks": production.batch_tasks,
    "batch_work_history": production.batch_work_history,
    "ledger_reconciliation": production.ledger_reconciliation,
    "visible_batches": production.visible_batches,
    "list_employees": reports.list_employees,
    "list_assignees": reports.list_assignees,
    "list_batches": reports.list_batches,
    "list_advance_requests": reports.list_advance_requests,
    "list_expenses": reports.list_expenses,
    "expense_total": reports.expense_total,
    "batch_counts": reports.batch_counts,
    "batches_by_stage": reports.batches_by_stage,
    "staff_by_role": reports.staff_by_role,
    "recent_batches": reports.recent_batches,
    "recent_work": reports.recent_work,
    "recent_advances": reports.recent_advances,
    "my_advance_requests": reports.my_advance_requests,
    "monthly_results": costing.monthly_results,
    "monthly_pay_ledger": payroll.monthly_pay_ledger,
    "localize_report": reports.localize_report,
    "batch_forecast": costing.batch_forecast,
    "pay_arrears": payroll.pay_arrears,
    "stage_output": production.stage_output,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    assert_matches_sql(QUERIES[name](spark, path), path, reference_sql(name))
