"""Master-table build and risk-profile jobs against their DuckDB reference queries."""

import pytest

from creditlens.plans import master, risk
from tests.conftest import assert_same, duck

CASES = [
    (master.credit_first_rows, master.CREDIT_FIRST_ROWS_SQL),
    (master.customer_merge, master.CUSTOMER_MERGE_SQL),
    (master.cleaning_attrition, master.CLEANING_ATTRITION_SQL),
    (master.table_row_counts, master.TABLE_ROW_COUNTS_SQL),
    (master.duplicate_key_counts, master.DUPLICATE_KEY_COUNTS_SQL),
    (master.master_null_counts, master.MASTER_NULL_COUNTS_SQL),
    (master.data_quality_audit, master.DATA_QUALITY_AUDIT_SQL),
    (risk.zone_default_rates, risk.ZONE_DEFAULT_RATES_SQL),
    (risk.branch_default_rates, risk.BRANCH_DEFAULT_RATES_SQL),
    (risk.zone_branch_default_rates, risk.ZONE_BRANCH_DEFAULT_RATES_SQL),
    (risk.branch_zone_rate_spread, risk.BRANCH_ZONE_RATE_SPREAD_SQL),
    (risk.debtinc_band_default_rates, risk.DEBTINC_BAND_DEFAULT_RATES_SQL),
    (risk.portfolio_bad_rate, risk.PORTFOLIO_BAD_RATE_SQL),
    (risk.default_rate_report, risk.DEFAULT_RATE_REPORT_SQL),
    (risk.zone_segment_grids, risk.ZONE_SEGMENT_GRIDS_SQL),
    (risk.risk_factor_ranking, risk.RISK_FACTOR_RANKING_SQL),
    (risk.numeric_summary, risk.NUMERIC_SUMMARY_SQL),
    (risk.debtinc_band_frequency, risk.DEBTINC_BAND_FREQUENCY_SQL),
    (risk.debt_measures_long, risk.DEBT_MEASURES_LONG_SQL),
    (risk.debt_box_stats, risk.DEBT_BOX_STATS_SQL),
    (risk.debt_box_stats_by_label, risk.DEBT_BOX_STATS_BY_LABEL_SQL),
    (risk.debt_outliers, risk.DEBT_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_master_build_writes_the_same_rows(spark, sf01):
    assert_same(master.credit_master_build(spark, sf01), duck(sf01), master.CREDIT_MASTER_BUILD_SQL)


def _under_partitions(spark, n, job, data_dir):
    from tests.conftest import normalise

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return normalise(job(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [risk.zone_default_rates, risk.debt_box_stats_by_label, risk.numeric_summary],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    assert _under_partitions(spark, 1, job, odd) == _under_partitions(spark, 13, job, odd)


def test_split_does_not_depend_on_partitioning(spark, odd):
    from creditlens.plans import scoring

    job = scoring.train_test_split
    assert _under_partitions(spark, 1, job, odd) == _under_partitions(spark, 13, job, odd)


def test_csv_extracts_build_the_same_master(spark, sf01, tmp_path):
    for name in master.EXTRACTS:
        table = spark.read.parquet(f"{sf01}/{name}.parquet").withColumnRenamed("row_ord", "Row Ord")
        table.write.option("header", True).option("nullValue", "NA").csv(f"{tmp_path}/{name}.csv")
    got = master.credit_master_build(spark, str(tmp_path), file_format="csv")
    assert_same(got, duck(sf01), master.CREDIT_MASTER_BUILD_SQL)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_columns_are_reported_by_name(spark, sf01, tmp_path, caplog, file_format):
    for name in master.EXTRACTS:
        table = spark.read.parquet(f"{sf01}/{name}.parquet").drop("zone")
        table.write.option("header", True).format(file_format).save(f"{tmp_path}/{name}.{file_format}")
    info = master.load_extracts(spark, str(tmp_path), file_format)["customer_info"]
    assert [r.args for r in caplog.records if r.name == master.__name__] == [("customer_info", ["zone"])]
    assert info.where("zone IS NOT NULL").isEmpty() and info.where("gender IS NOT NULL").count() > 0
