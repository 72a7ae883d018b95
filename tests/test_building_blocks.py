"""Test skew-resistant joins, ordered scans, percentiles and connected components against naive implementations."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, lit, struct, zeroifnull

from logweir.operators.components import connected_components
from logweir.operators.joins import range_join, skew_join
from logweir.operators.ordered import (
    build_range_bucketer,
    with_next,
    with_previous,
    with_running_total,
)
from logweir.operators.percentiles import compute_exact_summary
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)

# Thresholds at which Spark treats a few thousand rows as it would treat gigabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, how):
    with settings(spark, LARGE_DATA_CONF):
        facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )
        counts_df = (
            spark.range(60_000).groupBy((col("id") % 30_000).alias("key")).count()
        )
        result_df, baseline_df = (
            joined_df.groupBy("key").agg(F.max(struct(*joined_df.columns)))
            for joined_df in (
                skew_join(facts_df, counts_df, "key", how),
                facts_df.join(counts_df, "key", how),
            )
        )
        assert sorted(result_df.collect()) == sorted(baseline_df.collect())
        assert "skew=true" in get_physical_plan(result_df)
        assert "skew=true" not in get_physical_plan(baseline_df)


def test_range_join_matches_points_to_containing_intervals(spark):
    rng = random.Random(1)
    bounds = [
        -(2**63),
        2**63 - 1,
        *[rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 62)) for _ in range(60)],
    ]
    bounds += [bound + offset for bound in bounds[2:] for offset in (1, 16)]
    intervals = [(rng.choice("ab"), *sorted(rng.sample(bounds, 2))) for _ in range(80)]
    intervals += [("a", bound, bound + rng.choice([0, 1, 17])) for bound in bounds[2:]]
    points = [(rng.choice("abc"), bound) for bound in bounds]
    tables = (
        create_df(spark, points, "key STRING, place BIGINT"),
        create_df(spark, intervals, "key STRING, low BIGINT, high BIGINT"),
    )
    expected = [
        (key, pos, low, high)
        for key, pos in points
        for interval_key, low, high in intervals
        if key == interval_key and low <= pos < high
    ]
    assert_rows_equal(range_join(*tables, ["key"], "place", "low", "high"), expected)


def test_bucketed_scans_match_window_functions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), position**3, rng.choice([None] * 30 + [1, 5]))
        for position in range(-300, 300)
    ]
    df = create_df(spark, rows, "key STRING, place BIGINT, value BIGINT")
    value = col("value")
    scan_args = (["key"], ["place"], build_range_bucketer(df, "place")(col("place")))
    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)

    assert_rows_equal(
        with_previous(df, {"x": value}, *scan_args),
        df.withColumn("x", last(value, True).over(preceding)),
    )
    assert_rows_equal(
        with_next(df, {"x": value}, *scan_args),
        df.withColumn("x", first(value, True).over(following)),
    )
    expected_totals_df = df.withColumn("x", zeroifnull(F.sum(value).over(preceding)))
    assert_rows_equal(
        with_running_total(df, "x", value, *scan_args), expected_totals_df
    )


@pytest.mark.parametrize("expression", ["id * id * id", "concat('é\"', id)"])
def test_range_buckets_are_monotonic_and_balanced(spark, expression):
    df = spark.range(20_000).selectExpr(f"{expression} AS value")
    bucketed_df = df.withColumn(
        "bucket", build_range_bucketer(df, "value")(col("value"))
    )
    buckets = [bucket for _, bucket in sorted(collect_sorted_tuples(bucketed_df))]
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < 20_000 / 4


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "single": [7.0],
        "ties": [1.0] * 500 + [2.0] * 500,
        "tight": [1 + rng.random() / 1e6 for _ in range(300)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 9) for _ in range(2000)
        ],
    }
    quantiles = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key STRING, x DOUBLE",
    )
    expected = [
        (
            key,
            len(xs),
            min(xs),
            max(xs),
            fmean(xs),
            2 * len(xs),
            *np.quantile(xs, [*quantiles.values()]).tolist(),
        )
        for key, xs in groups.items()
    ]
    assert_rows_equal(
        compute_exact_summary(df, ["key"], "x", quantiles, {"twice": lit(2)}), expected
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(400, 600)],
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    expected = (
        [(n, 0) for n in range(1, 300)]
        + [(n, 400) for n in (*range(401, 600), 999)]
        + [(701, 700), (702, 700)]
    )
    assert_rows_equal(
        connected_components(
            create_df(spark, [*edges, (800, 800)], "a INT, b INT"), "a", "b"
        ),
        expected,
    )
