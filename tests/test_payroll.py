import pytest

from stitchwork.plans import payroll

QUERIES = {
    "salary_summary": payroll.salary_summary,
    "list_salaries": payroll.list_salaries,
    "money_totals": payroll.money_totals,
    "employee_payments": payroll.employee_payments,
    "employee_work_history": payroll.employee_work_history,
    "employee_public": payroll.employee_public,
    "payroll_balances": payroll.payroll_balances,
}


def test_statement_lists_are_sorted_and_never_null(spark, odd):
    rows = payroll.salary_statements(spark, odd).collect()
    assert rows
    for r in rows:
        assert r.work is not None and r.payments is not None
        keys = [(-w.created_at.timestamp(), w.id) for w in r.work]
        assert keys == sorted(keys)
        keys = [(-p.created_at.timestamp(), p.id) for p in r.payments]
        assert keys == sorted(keys)
