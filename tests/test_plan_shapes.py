"""Check that physical plans use scans, shuffles and joins that scale to large inputs."""

import re

import pytest

from tickerstar.etl.star import denormalize
from tickerstar.model import FACT
from tickerstar.operators.sizing import BROADCAST_LIMIT_SETTING
from tickerstar.plans import analytics, ingestion, integrity, quality, steps, warehouse
from tickerstar.sources.folder import TableFolder


@pytest.fixture
def explained(spark, largest_dir):
    def explain(plan, session=spark):
        return session._jvm.PythonSQLUtils.explainString(
            plan(session, largest_dir)._jdf.queryExecution(), "formatted"
        )

    return explain


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("plan", "most_shuffles"),
    [
        (ingestion.cleanse_staging, 0),
        (ingestion.repair_shifted_rows, 0),
        (warehouse.denormalize_star, 0),
        (integrity.check_primary_keys, 1),
        (integrity.check_foreign_keys, 1),
        (steps.dense_ids, 1),
        (quality.reconcile_staging_with_warehouse, 2),
        (analytics.price_returns_and_averages, 2),
        (analytics.unchanged_price_runs, 2),
        (analytics.split_adjusted_closes, 2),
    ],
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_single_partition(
    explained, plan, most_shuffles
):
    plan_text = explained(plan)
    assert operators(plan_text).count("Exchange") <= most_shuffles
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|Coalesce", plan_text
    )


def test_pages_are_parsed_once_when_rows_are_filtered(explained):
    assert operators(explained(steps.accepted_records)).count("ArrowEvalPython") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(explained):
    assert "GreaterThanOrEqual(id," in explained(steps.latest_day_rows)
    plan_text = explained(analytics.monthly_price_bars)
    assert "GreaterThan(lastprice,0.0)" in plan_text
    assert (
        "struct<id:bigint,company_key:bigint,lastprice:double,loaddate_key:bigint>"
        in plan_text
    )


def test_calendar_rollup_scans_fact_table_once(explained):
    assert explained(analytics.calendar_rollup).count("fact_marketwatch.parquet") == 1


def test_top_n_applies_partial_limit_before_shuffle(explained):
    assert "10, Partial" in explained(analytics.top_daily_movers)


def test_large_dimension_is_salted_not_broadcast_without_aqe_skew_join(
    explained, spark
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    plan_text = explained(steps.company_keys, session)
    assert "Broadcast" not in plan_text and "_salt" in plan_text


def test_large_dimension_join_scans_facts_once_and_splits_skewed_partition(
    spark, largest_dir
):
    session = spark.newSession()
    for name, value in {
        BROADCAST_LIMIT_SETTING: "20000",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(name, value)
    data = TableFolder(session, largest_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    denormalized_df = denormalize(
        data, data[FACT].repartition(8).mapInArrow(count_rows, FACT.ddl)
    )
    assert len(denormalized_df.toArrow()) == rows_read.value == data[FACT].count()
    assert (
        "skew=true" in denormalized_df._jdf.queryExecution().executedPlan().toString()
    )
