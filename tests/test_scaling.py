"""Tests that the skew-handling operators return exact results and distribute hot keys across tasks."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    xxhash64,
)

from tests.running import session_settings
from tillstats.operators import grouped, joins, selection
from tillstats.operators.frequencies import build_frequency_table
from tillstats.operators.grouped import Grouped
from tillstats.operators.selection import SortedColumn, exact_quantiles
from tillstats.plans.preprocessing import measure_values
from tillstats.queries import description, series
from tillstats.schema import MEASURES
from tillstats.settings import get_broadcast_threshold
from tillstats.storage.scratch import materialize_sized


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, a third with key 0 and another third with a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 + 1 END AS key"
    )


@pytest.mark.parametrize(
    ("kind", "draw"),
    [
        ("double", lambda rng: rng.gauss(0, 1) * 10 ** rng.randint(-300, 300)),
        ("double", lambda rng: 1e9 + rng.randrange(10**6) * 2**-23),
        ("double", lambda rng: rng.choice([-0.0, 0.0, 5e-324, 0.1, 0.1])),
        ("bigint", lambda rng: rng.randrange(-(2**63), 2**63)),
        ("bigint", lambda rng: rng.choice([2**63 - 1 - rng.randrange(2000), -(2**63)])),
    ],
)
def test_selection_finds_exact_order_statistics(frame, kind, draw):
    rng = random.Random(1)
    values = [draw(rng) for _ in range(3000)]
    positions = [0, 1, 700, 701, 1500, 2998, 2999]
    column = SortedColumn(
        frame([(value,) for value in [*values, None]], f"x {kind}"), "x"
    )
    assert column.values_at(positions) == {
        position: sorted(values)[position] for position in positions
    }


def test_selection_plan_size_does_not_grow_with_requested_positions(spark, monkeypatch):
    column = SortedColumn(spark.range(10**6, 11 * 10**5), "id")
    plan_sizes = []
    original_summarize = selection.summarize

    def summarize_spy(df, *group_by, **aggregates):
        plan_sizes.append(len(get_executed_plan(df)))
        return original_summarize(df, *group_by, **aggregates)

    monkeypatch.setattr(selection, "summarize", summarize_spy)
    for positions in ([7], range(7, 10**5, 1500)):
        assert column.values_at(positions) == {
            position: 10**6 + position for position in positions
        }
    assert max(plan_sizes) < 1.5 * min(plan_sizes)


def test_measure_values_returns_value_counts_per_measure(spark):
    sales_df = spark.range(900).selectExpr(
        *(f"nullif(id % 3, 0) AS {name}" for name in MEASURES)
    )
    counts = measure_values(sales_df).where("weight > 0").collect()
    assert set(counts) == {
        (name, value, 300) for name in MEASURES for value in (None, 1.0, 2.0)
    }


def test_quantiles_interpolate_and_ignore_non_finite_values(frame):
    df = frame(
        [(value,) for value in (4.0, math.nan, 1.0, None, math.inf, 2.0, 10.0)],
        "x double",
    )
    assert exact_quantiles(df, "x", [0, 0.25, 0.5, 1]) == list(
        np.quantile([1, 2, 4, 10], [0, 0.25, 0.5, 1])
    )
    assert exact_quantiles(df.where("x IS NULL"), "x", [0.5]) == [None]


def test_large_lookup_join_is_exact_and_distributes_hot_keys(spark, skewed, split):
    lookup = materialize_sized(
        skewed.groupBy("key").agg(count("*").alias("load"), count("*").alias("size"))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_pdf = (
            joins.join_lookup(skewed, lookup, ["key"], "load")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf.id) == list(range(6000))
    assert (
        joined_pdf["size"]
        == joined_pdf.groupby("key", dropna=False).id.transform("size")
    ).all()
    assert joined_pdf.task.value_counts().max() < 6000 / 4


@pytest.mark.parametrize("n_rows", [3_000_000, 6_000_000])
def test_shuffle_join_partition_size_does_not_grow_with_input(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", "if(id % 3 = 0, NULL, double(id % 5000)) AS key"
    )
    lookup = materialize_sized(
        df.groupBy("key").agg(count("*").alias("load"), F.max("key").alias("twin"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = joins.join_lookup(df, lookup, ["key"], "load").withColumn(
            "task", spark_partition_id()
        )
        matches_per_task = dict(
            joined_df.groupBy("task").agg(expr("count_if(key <=> twin)")).collect()
        )
    assert sum(matches_per_task.values()) == n_rows
    assert max(matches_per_task.values()) < 375_000


@pytest.mark.parametrize("hashes_collide", [False, True])
@pytest.mark.parametrize(
    ("kind", "keys", "sizes"),
    [
        (
            "string",
            [None, None, "", "a", "a", "A", "a ", "7"],
            [2, 2, 1, 2, 2, 1, 1, None],
        ),
        (
            "double",
            [None, 0.0, -0.0, math.nan, -math.nan, math.inf, 0.1, 7.0],
            [1, 2, 2, 2, 2, 1, 1, None],
        ),
    ],
)
def test_repartitioned_join_matches_keys_exactly(
    frame, split, monkeypatch, kind, keys, sizes, hashes_collide
):
    monkeypatch.setattr(joins, "_JOINED_ROWS_PER_TASK", 3)
    monkeypatch.setattr(joins, "task_count", lambda _: 2)
    if hashes_collide:
        monkeypatch.setattr(
            joins, "key_hash", lambda columns: pmod(xxhash64(*columns), lit(2))
        )
    materialized = materialize_sized(frame(enumerate(keys), f"id bigint, key {kind}"))
    lookup = materialize_sized(
        materialized.frame.where("id < 7")
        .groupBy("key")
        .count()
        .withColumn("size", col("count"))
    )
    for left in (materialized, materialized.frame):
        joined_df = joins.join_lookup(left, lookup, ["key"], "count")
        assert get_executed_plan(joined_df).count("REPARTITION_BY_NUM") == 2
        assert joined_df.columns == ["id", "key", "size"]
        assert [row.size for row in sorted(joined_df.collect())] == sizes


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    def is_salted(text_length):
        lookup = materialize_sized(
            skewed.groupBy("key")
            .count()
            .withColumn("text", repeat(lit("x"), text_length))
        )
        return "_salt" in get_executed_plan(
            joins.join_lookup(skewed, lookup, ["key"], "count")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert get_broadcast_threshold(spark) == 102_400
        assert (is_salted(1), is_salted(1000)) == (False, True)


def test_only_hot_keys_are_split_into_ranges_of_bounded_size(skewed, split):
    table = build_frequency_table(skewed, "id", ["key"])
    ranges = table.large.groupBy("key", "range_no").count().collect()
    assert {row.key for row in ranges} == {0, None}
    assert max(row["count"] for row in ranges) < 2000 / 4
    assert table.small.count() == 2000


def test_group_just_over_threshold_gets_two_ranges_regardless_of_partition_count(
    spark, split
):
    materialized = materialize_sized(
        spark.range(41).selectExpr("0 AS key", "id", "1L AS weight")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        ranges = (
            Grouped.of(materialized, ["key"])
            .accumulate("id")
            .large.select("range_no")
            .collect()
        )
    assert len(set(ranges)) == 2


def test_ranks_are_correct_when_hot_key_limit_is_exceeded(skewed, split, monkeypatch):
    monkeypatch.setattr(grouped, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    df = skewed.selectExpr("*", "id % 7 AS x", "1L AS weight")
    ranked_pdf = Grouped.of(df, ["key"]).rank("x").frame.toPandas()
    assert len(ranked_pdf) == 6000
    assert (
        ranked_pdf.x_rank + (ranked_pdf.n + 1) / 2
        == ranked_pdf.groupby("key", dropna=False).x.rank()
    ).all()


def test_filters_and_projections_are_pushed_down(spark, small):
    plan = get_executed_plan(description.approx_group_quantiles(spark, small.folder))
    fields = "unidades:bigint,monto_aplicado:double"
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        fields,
        f"{fields},local_id:bigint",
        f"sku:string,{fields}",
    ]
    assert plan.count("GreaterThan(unidades,0)") == 3


def test_series_plan_has_two_shuffles_after_cleaning_and_one_python_udf_step(
    spark, small
):
    plan = get_executed_plan(series.store_stl_components(spark, small.folder))
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (3, 1)
    assert "SinglePartition" not in plan
