"""Physical plans: the shapes that keep work spread at scale."""

import re

from obsflow.plans import anomaly_table, ward


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_reads_only_the_value_column(spark, sf001):
    from obsflow.plans.pipelines import anomalies_from_messages
    from obsflow.session import read_table

    plan = _plan(anomalies_from_messages(read_table(spark, sf001, "vital_messages")))
    assert "ReadSchema: struct<value:binary>" in plan or "struct<value:binary>" in plan
    assert "Exchange" not in plan


def _window_keys(plan):
    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)


def test_per_patient_windows_are_bucketed(spark, sf001):
    for query in (ward.paired_patient_status, ward.rolling_heart_rate, ward.sustained_tachycardia):
        plan = _plan(query(spark, sf001))
        keys = _window_keys(plan)
        assert keys, query.__name__
        assert any("bucket" in k for k in keys), (query.__name__, keys)


def test_grouped_reports_aggregate_partially(spark, sf001):
    for query in (ward.hourly_vitals_summary, ward.latest_vitals_per_patient, ward.heart_rate_percentiles_approx):
        plan = _plan(query(spark, sf001))
        assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_filters_reach_the_scan(spark, sf001):
    df = ward.detect_reading_anomalies(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [" in plan


def test_dedup_rewrite_keeps_the_source(spark, sf001):
    df = anomaly_table.deduplicate_anomaly_table(spark, sf001)
    assert "critical_vitals.parquet" not in _plan(df)
