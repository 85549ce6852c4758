"""Check that Spark chooses physical plans that scale to large datasets."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.helpers import sample_dir
from trackflow.operators import alerts
from trackflow.operators.lookup import Lookup
from trackflow.plans.releases import traffic_shares
from trackflow.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def test_metric_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    points_df = alerts.filter_monitored_points(
        load_table(spark, sample_dir("sf0.001"), "metric_points"),
        alerts.DRIFT_THRESHOLDS,
    )
    plan = plan_of(alerts.readings(points_df, ["model_name", "metric"]))
    assert "PushedFilters: [IsNotNull(value), In(metric" in plan
    assert (
        "ReadSchema: struct<model_name:string,metric:string,ts:timestamp,value:double>"
        in plan
    )


def test_traffic_shares_prunes_request_and_recommendation_columns(spark, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(traffic_shares(spark, sample_dir("sf0.001")))
    )
    assert "request:" not in read_schema and "similar_tracks" not in read_schema


@pytest.mark.parametrize(("keys", "shuffled"), [(5, False), (500, True)])
def test_lookup_is_fully_broadcast_only_within_size_limit(
    spark, plan_of, tiny_limits, keys, shuffled
):
    lookup = Lookup(spark.range(keys).withColumn("value", lit(1)), ["id"])
    assert ("SortMergeJoin" in plan_of(lookup.attach(spark.range(1000)))) == shuffled
