"""Test the generic operators against brute-force results on inputs with hot keys, ties and nulls."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from devtide.operators.communities import modularity_communities
from devtide.operators.components import connected_components
from devtide.operators.cooccurrence import count_pairs
from devtide.operators.grid_salting import Salting, grid_join, measure_hot_keys
from devtide.operators.heavy_hitters import prune_counts
from devtide.operators.interval_counts import count_interval_pairs
from devtide.operators.interval_join import Side, interval_join
from devtide.operators.medians import with_median
from devtide.operators.ranking import last_rows
from devtide.operators.reach import count_nodes_by_distance
from devtide.operators.scans import ScanSpec, build_quantile_slicer
from devtide.operators.set_similarity import find_similar_sets
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.operators.token_classifier import predict_labels
from devtide.session import default_settings
from tests.support import (
    assert_same_rows,
    max_task_row_fraction,
    make_timestamp,
    physical_plan,
    create_cluster_like_session,
)

WINDOW = timedelta(days=2)


@pytest.fixture(scope="module")
def timed_rows():
    rng = random.Random(5)

    def make_row():
        timestamp = make_timestamp(
            rng.randint(-20, 20) / 4, microseconds=rng.choice([0, 0, 1])
        )
        return (
            rng.choice([1, 1, 1, 2, 3, None]),
            timestamp,
            rng.choice(["x", "y", None]),
        )

    return [make_row() for _ in range(500)], [make_row() for _ in range(150)]


@pytest.fixture(scope="module")
def sides(spark, timed_rows):
    left_df = spark.createDataFrame(
        timed_rows[0], "a long, a_ts timestamp_ntz, a_label string"
    )
    right_df = spark.createDataFrame(
        timed_rows[1], "b long, b_ts timestamp_ntz, b_label string"
    )
    return Side(left_df, "a", "a_ts"), Side(right_df, "b", "b_ts")


@pytest.fixture(scope="module")
def all_pairs(timed_rows):
    left, right = timed_rows
    return [
        a + b
        for a in left
        for b in right
        if a[0] is not None and a[0] == b[0] and abs(a[1] - b[1]) <= WINDOW
    ]


@pytest.mark.parametrize("base_ways", [1, 3])
@pytest.mark.parametrize("hot", [None, [(1, 3, 4), (2, 1, 2)]])
def test_interval_join_returns_each_pair_once(spark, sides, all_pairs, hot, base_ways):
    hot_keys_df = (
        spark.createDataFrame(hot, "key long, left_ways int, right_ways int")
        if hot
        else None
    )
    salting = Salting(hot_keys_df, base_ways) if hot or base_ways > 1 else None
    assert_same_rows(interval_join(*sides, WINDOW, salting), all_pairs)


@pytest.mark.parametrize("crowded_above", [0, 100, 1000])
def test_interval_pair_counts_match_join_with_and_without_trees(
    sides, all_pairs, crowded_above
):
    counts_df = count_interval_pairs(
        *sides, WINDOW, ["a", "a_ts", "a_label", "b_label"], crowded_above
    )
    expected = Counter((*pair[:3], pair[5]) for pair in all_pairs)
    totals_df = counts_df.groupBy("a", "a_ts", "a_label", "b_label").sum("pairs")
    assert_same_rows(totals_df, [(*group, count) for group, count in expected.items()])


def test_interval_pair_counts_do_not_materialize_hot_key_pairs(spark):
    num_rows = 200_000
    timestamp = F.expr(
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL '0.5' SECOND"
    )
    left = Side(
        spark.range(num_rows).select(F.lit(1).alias("a"), timestamp.alias("a_ts")),
        "a",
        "a_ts",
    )
    right = Side(
        spark.range(num_rows).select(F.lit(1).alias("b"), timestamp.alias("b_ts")),
        "b",
        "b_ts",
    )
    assert (
        count_interval_pairs(left, right, WINDOW, ["a"]).agg(F.sum("pairs")).first()[0]
        == num_rows * num_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_skewed_partition_between_aggregations_on_join_key(spark, how):
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id"))
    )
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with default_settings(spark, low_thresholds):
        totals_df = (
            skew_join(df, df.groupBy("key").count(), "key", how=how)
            .groupBy("key")
            .sum("id")
        )
        assert sum(row[1] for row in totals_df.collect()) == sum(range(90_000))
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_results(spark, how):
    df = spark.range(120_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE id % 4 END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(2, "a"), (2, "b"), (5, "c"), (None, "d")], "key int, name string"
    )
    hot_keys = find_hot_keys(df.select("key"))
    assert sum(map(len, hot_keys.values())) == 3
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew_join(df, lookup_df, "key", how=how, hot=hot_keys)
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup_df, "key", how).select(joined_df.columns).collect()
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salt_buckets_are_sized_to_quarter_of_average_partition(spark):
    left_df = spark.range(90_000).select(
        F.when(F.col("id") < 60_000, 7).otherwise(F.col("id"))
    )
    assert_same_rows(measure_hot_keys(left_df, spark.range(10_000)), [(7, 20, 1)])


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_sequential_scan_per_group(spark, descending):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), i**3, rng.randint(-9, 9))
        for i in range(-150, 150)
    ]
    df = spark.createDataFrame(rows, "name string, position long, value long")
    scan = ScanSpec(
        ["name"],
        ["position"],
        build_quantile_slicer(df, F.col("position"))(F.col("position")),
        descending,
    )
    result_df = scan.running_sum(df, F.col("value"), "sum")
    result_df = scan.max_before(
        scan.running_max(result_df, F.col("sum"), "peak"), F.col("sum"), "earlier_peak"
    )

    expected = []
    for name in ("hot", "cold", None):
        group = sorted(
            (row for row in rows if row[0] == name),
            key=lambda row: row[1],
            reverse=descending,
        )
        running_sums = list(accumulate(row[2] for row in group))
        running_maxes = list(accumulate(running_sums, max))
        expected += [
            (*row, *aggs)
            for row, *aggs in zip(
                group, running_sums, running_maxes, [None, *running_maxes]
            )
        ]
    assert_same_rows(result_df, expected)


def test_quantile_slices_are_balanced_for_skewed_positions(spark):
    df = spark.range(64_000).selectExpr("if(id < 63000, id, id * 1000000000) AS at")
    slice_sizes = (
        df.groupBy(build_quantile_slicer(df, F.col("at"))(F.col("at")))
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) <= 2 * 64_000 / len(slice_sizes)


@pytest.mark.parametrize("n", [1, 7, 299, 300, 301])
def test_last_rows_is_exact_for_any_limit(spark, n):
    df = spark.range(300).select((F.col("id") * F.col("id") + 2**60).alias("line_no"))
    expected = [(i * i + 2**60, 300 - i) for i in range(max(300 - n, 0), 300)]
    assert_same_rows(last_rows(df, "line_no", n), expected)


def test_medians_are_exact(spark):
    rng = random.Random(4)
    choices = [-(10**12), -3, 0, 1, 2, 10**9, 10**9 + 1, 10**9 + 2]
    groups = {
        group: rng.choices(choices, k=rng.randint(1, 8)) for group in [None, *range(60)]
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [None, *values]
    ] + [(99, None)]
    histogram_df = (
        spark.createDataFrame(rows, "g long, v long").groupBy("g", "v").count()
    )
    result_df = with_median(
        histogram_df.select("g").distinct(), histogram_df, ["g"], "v", "count", "median"
    )
    assert_same_rows(
        result_df,
        [(g, float(statistics.median(values))) for g, values in groups.items()]
        + [(99, None)],
    )


def test_connected_components_handles_long_chains(spark):
    nodes_df = spark.range(3000)
    edges_df = nodes_df.filter(F.col("id") % 1000 != 999).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )
    stats_df = (
        connected_components(nodes_df, edges_df)
        .groupBy("component")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert_same_rows(
        stats_df.drop("component"),
        [(start, start + 999, 1000) for start in (0, 1000, 2000)],
    )


def test_distance_counts_support_more_labels_than_one_bitmask_word(spark):
    targets_df = spark.createDataFrame(
        [(i % 3, f"label{i}") for i in range(150)], "id long, label string"
    )
    edges_df = spark.createDataFrame([(2, 1), (1, 0)], "src long, dst long")
    expected = [(f"label{i}", hops, 1) for i in range(150) for hops in range(3 - i % 3)]
    assert_same_rows(count_nodes_by_distance(targets_df, edges_df), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = random.Random(6)
    sample_sizes = rng.choices([1, 2, 3, 5, 12, 30], k=300)
    sets = [
        set(rng.choices(range(30), weights=range(30, 0, -1), k=k)) for k in sample_sizes
    ]
    sets += sets[:20]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    df = spark.createDataFrame(
        [(i, list(items)) for i, items in enumerate(sets)], "id long, items array<long>"
    )
    assert_same_rows(find_similar_sets(df, threshold), expected)


def test_prune_counts_subtracts_largest_count_beyond_capacity(spark):
    counts_df = spark.createDataFrame(
        [("a", 9), ("b", 4), ("c", 2), ("d", 2), (None, 1)], "key string, n long"
    )
    assert_same_rows(prune_counts(counts_df, ["key"], "n", 3), [("a", 7), ("b", 2)])
    assert_same_rows(prune_counts(counts_df, ["key"], "n", 5), counts_df.collect())


def test_duplicate_hot_key_rows_get_different_salts(spark):
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 120_000, 1, 32).select(
        F.least(F.col("id"), F.lit(7)).alias("key")
    )
    assert (
        max_task_row_fraction(
            skew_join(df, df.distinct(), "key", hot=find_hot_keys(df))
        )
        < 0.25
    )


def test_salt_bucket_count_scales_with_shuffle_partitions(spark):
    session = create_cluster_like_session(spark, 100)
    ((_, left_buckets, right_buckets),) = measure_hot_keys(
        session.range(10**6).select(F.lit(7)), session.range(9)
    ).collect()
    assert (left_buckets, right_buckets) == (400, 1)


def test_grid_join_distributes_key_skewed_on_both_sides(spark):
    df = (
        create_cluster_like_session(spark)
        .range(6000)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    )
    joined_df = grid_join(df, df.toDF("key", "other"), "key")
    assert joined_df.count() == 2000**2 + 4000
    assert max_task_row_fraction(joined_df) < 0.25


def test_count_pairs_includes_all_pairs_in_large_sets(spark):
    sets = [
        list(range(300)),
        list(range(100, 229)),
        list(range(128)),
        [],
        [5, 250],
        [250, 5],
    ]
    expected = Counter(
        pair
        for items in sets
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    pair_counts_df = count_pairs(
        spark.createDataFrame([(items,) for items in sets], "items array<int>"), "items"
    )
    assert_same_rows(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


def test_path_graph_communities_merge_until_no_modularity_gain(spark):
    edges = [
        (node + direction, node + 1 - direction, 1)
        for node in range(199)
        for direction in (0, 1)
    ]
    members_df = modularity_communities(
        spark.range(200),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
    )
    community = dict(members_df.collect())
    volumes = Counter(community[src] for src, _, _ in edges)
    cut_edges = [
        (community[src], community[dst])
        for src, dst, _ in edges
        if community[src] != community[dst]
    ]
    assert all(volumes[a] * volumes[b] >= len(edges) for a, b in cut_edges)
    assert (
        1
        - len(cut_edges) / len(edges)
        - sum((volume / len(edges)) ** 2 for volume in volumes.values())
        > 0.8
    )


def test_predict_labels_supports_many_labels_per_token(spark):
    df = spark.range(4 * 1600).selectExpr(
        "id",
        "id % 1600 AS label",
        "array(concat('a', id % 40), concat('b', id % 1600 div 40)) AS tokens",
    )
    predictions_df = predict_labels(df.filter("id >= 1600"), df.filter("id < 1600"))
    assert_same_rows(predictions_df, [(label, label) for label in range(1600)])


def compute_reference_predictions(training_rows, examples, smoothing=10.0):
    label_counts = Counter(label for label, _ in training_rows)
    token_counts = Counter(token for _, tokens in training_rows for token in tokens)
    token_label_counts = Counter(
        (token, label) for label, tokens in training_rows for token in tokens
    )
    for id_, tokens in examples:
        scores = Counter(
            {max(label_counts, key=lambda label: (label_counts[label], label)): 0.0}
        )
        for (token, label), count in token_label_counts.items():
            prior = label_counts[label] / len(training_rows)
            lift = (
                (count + smoothing * prior) / (token_counts[token] + smoothing) / prior
            )
            if token in (tokens or ()) and lift > 1:
                scores[label] += math.log(lift)
        yield id_, min(
            scores,
            key=lambda label: (
                -round(math.log(label_counts[label]) + scores[label], 9),
                label,
            ),
        )


@pytest.mark.parametrize("slice_size", [2**21, 150])
def test_predictions_match_reference_implementation(spark, monkeypatch, slice_size):
    monkeypatch.setattr(
        "devtide.operators.token_classifier._EVIDENCE_PER_SLICE", slice_size
    )
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(25)]
    training_rows = [
        (f"label{rng.randrange(40)}", rng.sample(vocabulary, 4)) for _ in range(120)
    ]
    training_rows += [("tie b", ["tie"]), ("tie a", ["tie"])] * 5
    examples = [(i, rng.sample(vocabulary, i % 9)) for i in range(200)]
    examples += [(None, ["word1"]), (-1, None), (-2, ["unseen", None]), (-3, ["tie"])]
    predictions_df = predict_labels(
        spark.createDataFrame(training_rows, "label string, tokens array<string>"),
        spark.createDataFrame(examples, "id long, tokens array<string>"),
    )
    assert_same_rows(
        predictions_df, compute_reference_predictions(training_rows, examples)
    )


def count_shuffled_rows(spark, job_group):
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def test_predict_labels_does_not_shuffle_per_example_token_scores(spark):
    training_df = spark.range(1000).selectExpr(
        "id AS label", "array(concat('word', id % 2)) AS tokens"
    )
    examples_df = spark.range(2000).selectExpr(
        "id", "array(concat('word', id % 2)) AS tokens"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "votes")
    try:
        assert_same_rows(
            predict_labels(training_df, examples_df), [(i, i % 2) for i in range(2000)]
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < count_shuffled_rows(spark, "votes") < 50_000
    ), "2,000 examples cast a million votes"
