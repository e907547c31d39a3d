"""Lost customers, conflicting records and CSV loads against direct computations."""

import pytest

from creditlens.operators.profile import record_conflicts
from creditlens.plans import customers, master
from tests.conftest import assert_same, duck

CASES = [
    (customers.excluded_customers, customers.EXCLUDED_CUSTOMERS_SQL),
    (customers.customer_record_conflicts, customers.CUSTOMER_RECORD_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_kept_and_excluded_customers_are_all_customers(spark, odd):
    kept = {r[0] for r in master.credit_master_build(spark, odd).select("custid").distinct().collect()}
    lost = [r[0] for r in customers.excluded_customers(spark, odd).select("custid").collect()]
    every = {r[0] for r in master.load_extracts(spark, odd)["credit_details"].select("custid").distinct().collect()}
    assert len(lost) == len(set(lost)) and kept.isdisjoint(lost) and kept | set(lost) == every


def test_an_exact_copy_changes_only_the_row_count(spark):
    rows = [(1, 2.0, None), (1, 2.0, 5), (None, 1.0, 1), (None, 3.0, 1), (0, 1.0, 1), (2, 7.0, None), (2, 7.0, None)]
    df = spark.createDataFrame(rows, "custid bigint, x double, y int")
    found = {tuple(r) for r in record_conflicts(df, "custid", ["x", "y"]).collect()}
    assert found == {(1, "y", 2, 2), (None, "x", 2, 2)}
    more = df.union(df.where("custid = 1").limit(1))
    assert {tuple(r) for r in record_conflicts(more, "custid", ["x", "y"]).collect()} == {(1, "y", 3, 2), (None, "x", 2, 2)}
