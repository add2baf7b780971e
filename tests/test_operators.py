"""Test each operator against a brute-force reference, with single-task and split groups.

The data is skewed: one group holds most of the rows and repeats one size and one value many times.
"""

import itertools
import random
import statistics
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit, when

from lotwise.operators.band_median import Band, with_peer_median
from lotwise.operators.bloom import BloomFilter
from lotwise.operators.components import connected_components
from lotwise.operators.groups import (
    TASK_ROWS_SETTING,
    GroupSpec,
    first_per_key,
    last_per_key,
)
from lotwise.operators.least_squares import fit_least_squares
from lotwise.operators.ordering import (
    number_rows,
    running_min,
    running_sum,
    top_per_key,
    with_previous,
)
from lotwise.operators.packing import pack_blocks
from lotwise.operators.quantiles import Quantile, median, summarize, with_group_median
from lotwise.operators.trimming import trim_outliers
from lotwise.runtime import literal_frame
from tests.brute_force import components, group_rows, trimmed
from tests.support import assert_same_rows, to_tuples

GROUP_SIZES = {"hot": 400, "some": 40, "two": 2, "one": 1}
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng, ids = random.Random(3), itertools.count()
    boundary_sizes = [70.0, 100.0, 130.0, 100 * 0.7, 70 * 1.3, 49.0]
    return [
        (
            group,
            next(ids),
            rng.choice(
                [70.0, rng.choice(boundary_sizes), round(rng.uniform(25, 250), 1)]
            ),
            rng.choice(
                [50.0, float(rng.randint(40, 60)), round(rng.lognormvariate(4, 0.6), 2)]
            ),
        )
        for group, size in GROUP_SIZES.items()
        for _ in range(size)
    ]


@pytest.fixture
def frame(spark, points):
    return literal_frame(
        spark, points, "g string, id bigint, size double, v double"
    ).repartition(3)


@pytest.fixture
def by(frame, either_way) -> GroupSpec:
    return GroupSpec.measure(frame, "g")


def test_group_spec_checks_largest_group_against_task_row_limit(frame, small_tasks):
    small_tasks(400)
    spec = GroupSpec.measure(frame, "g")
    assert spec.largest == 400 and spec.split_by("size").fit_one_task
    small_tasks(399)
    assert not GroupSpec.measure(frame, "g").fit_one_task
    _, filtered_spec = GroupSpec.measure(frame, "g").settle(frame.filter("id > 0"))
    assert filtered_spec.fit_one_task


@pytest.mark.parametrize("few_values", [False, True])
def test_peer_median(frame, by, points, few_values):
    def get_peer_stats(group, row_id, row_size):
        low, high = row_size * 0.7, row_size * 1.3
        values = [
            v
            for g, i, s, v in points
            if g == group and i != row_id and low <= s <= high
        ]
        return len(values), statistics.median(values) if values else None

    result = with_peer_median(
        frame, by, Band("size", "v", 0.7, 1.3), "n", "middle", few_values
    )
    assert sorted(to_tuples(result)) == sorted(
        (*row, *get_peer_stats(*row[:3])) for row in points
    )


def test_row_number_and_lag(frame, by, points):
    order = [desc("v"), "id"]
    ranked = [
        sorted(rows, key=lambda p: (-p[3], p[1]))
        for rows in group_rows(points, 0).values()
    ]
    assert_same_rows(
        number_rows(frame, by, order, "place", "of"),
        [
            (*row, rank, len(rows))
            for rows in ranked
            for rank, row in enumerate(rows, 1)
        ],
    )
    assert_same_rows(
        with_previous(frame, by, order, "id"),
        [
            (*row, rows[i - 1][1] if i else None)
            for rows in ranked
            for i, row in enumerate(rows)
        ],
    )


@pytest.mark.parametrize("running, fold", [(running_sum, sum), (running_min, min)])
def test_running_aggregates(frame, by, points, running, fold):
    expected = [
        (*p, fold(q[3] for q in points if q[0] == p[0] and q[1] <= p[1]))
        for p in points
    ]
    assert_same_rows(running(frame, by, ["id"], "v", "so_far"), expected)


def test_quantiles_skip_nulls_and_keep_all_null_groups(frame, by, points):
    df = frame.withColumn(
        "v", when((col("id") % 5 > 0) & (col("g") != "one"), col("v"))
    )
    values = {
        g: [p[3] for p in rows if p[1] % 5] for g, rows in group_rows(points, 0).items()
    }
    expected = {
        g: np.quantile(v, [0.25, 0.5, 1]).tolist()
        for g, v in values.items()
        if g != "one"
    }
    expected["one"] = [None] * 3
    quantiles = dict(
        low=Quantile("v", 0.25), middle=median("v"), top=Quantile("v", 1.0)
    )
    summary_df = summarize(df, by, **quantiles, n=count("*"))
    assert_same_rows(
        summary_df, [(g, *expected[g], GROUP_SIZES[g]) for g in GROUP_SIZES]
    )
    medians_df = with_group_median(df, by, "v", "middle").select("id", "middle")
    assert_same_rows(medians_df, [(p[1], expected[p[0]][1]) for p in points])


def test_quantiles_are_exact_with_multiple_passes_and_duplicates(spark, small_tasks):
    small_tasks(10)
    rng = np.random.default_rng(11)
    samples = rng.lognormal(15, 2, 60_001)
    values = {
        "spread": samples,
        "copies": np.concatenate([samples, np.full(50_000, np.quantile(samples, 0.4))]),
        "two values": np.repeat([1.0, 3.0], 30_000),
    }
    df = literal_frame(
        spark, [(g, v) for g in values for v in values[g]], "g string, v double"
    )
    probs = [0.0, 0.001, 0.25, 0.5, 0.9999, 1.0]
    quantiles = {f"q{n}": Quantile("v", prob) for n, prob in enumerate(probs)}
    summary_df = summarize(df.repartition(7), GroupSpec.measure(df, "g"), **quantiles)
    assert_same_rows(
        summary_df, [(g, *np.quantile(values[g], probs).tolist()) for g in values]
    )


def test_trim_outliers(frame, by, points):
    expected = [
        (g, *trimmed([p[3] for p in rows])) for g, rows in group_rows(points, 0).items()
    ]
    assert max(row[3] for row in expected) > 1
    assert_same_rows(trim_outliers(frame, by, "v"), expected)


@pytest.mark.parametrize("limit", [30, 400])
def test_packing(spark, either_way, limit):
    """With the larger limit, a single message spans several full ranges of a split group."""
    rng = random.Random(limit)
    lengths = [0, 1, 2, 3, 5, 8, 13, 14] * 8 + [limit - 2, limit, limit + 1]
    texts = {
        group: [rng.choice("añ🏠") * rng.choice(lengths) for _ in range(size)]
        for group, size in GROUP_SIZES.items()
    }
    expected = []
    for group, pending in texts.items():
        for message_no in itertools.count(1):
            counts = [
                n
                for n in range(1, len(pending) + 1)
                if len("--".join(pending[:n])) <= limit
            ]
            n_blocks = max(counts, default=1)
            expected.append(
                (group, message_no, n_blocks, "--".join(pending[:n_blocks]))
            )
            if not (pending := pending[n_blocks:]):
                break
    rows = [(group, *block) for group in texts for block in enumerate(texts[group])]
    df = literal_frame(
        spark, rows, "g string, position bigint, block_text string"
    ).repartition(3)
    assert_same_rows(pack_blocks(df, GroupSpec.measure(df, "g"), limit, "--"), expected)


@pytest.mark.parametrize("limit, batch_rows", [(30, 1), (30, 7), (400, 7)])
def test_packing_across_batches(spark, either_way, limit, batch_rows):
    """Messages can span multiple Arrow batches, and a batch can cross a group boundary."""
    spark.conf.set(BATCH_ROWS_SETTING, str(batch_rows))
    try:
        test_packing(spark, either_way, limit)
    finally:
        spark.conf.unset(BATCH_ROWS_SETTING)


@pytest.mark.parametrize(
    "task_rows", [40_000, 20_000], ids=["whole group", "split group"]
)
def test_packing_large_group_uses_bounded_worker_memory(spark, monkeypatch, task_rows):
    def report_peak(batches):
        for _ in batches:
            yield pa.record_batch({"peak": [pa.default_memory_pool().max_memory()]})

    # Changing the environment forces a fresh Python worker. Tasks run one at a time, so all use it.
    monkeypatch.setitem(
        spark.sparkContext.environment, "LOTWISE_TEST_WORKER", uuid.uuid4().hex
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(BATCH_ROWS_SETTING, "250")
    session.conf.set(TASK_ROWS_SETTING, str(task_rows))
    n_blocks, length = 40_000, 900
    blocks_df = session.range(n_blocks).selectExpr(
        "'hot' AS g", "id AS position", f"lpad(id, {length}, '.') AS block_text"
    )
    packed_df = pack_blocks(blocks_df, GroupSpec.measure(blocks_df, "g"), 4000, "--")
    size_counts_df = packed_df.groupBy("n_blocks", F.length("message_text")).count()
    assert to_tuples(size_counts_df) == [(4, 4 * length + 6, n_blocks // 4)]
    [(peak,)] = (
        session.range(1, numPartitions=1)
        .mapInArrow(report_peak, "peak bigint")
        .collect()
    )
    assert 4000 < peak < n_blocks * length / 10


def test_packing_union_of_prepartitioned_inputs(spark):
    """The union inputs differ enough in size that AQE would coalesce them differently."""
    df = spark.range(40_000).selectExpr(
        "id % 20 AS g", "sha2(string(id), 256) AS block_text"
    )
    headers_df = df.groupBy("g").agg(F.max("block_text").alias("block_text"))
    numbered_df = number_rows(
        df, GroupSpec.measure(df, "g"), ["block_text"], "position"
    )
    blocks_df = headers_df.withColumn("position", lit(0)).union(numbered_df)
    packed_df = pack_blocks(
        blocks_df, GroupSpec.measure(blocks_df, "g"), 3 * 64 + 4, "--"
    )
    expected = itertools.product(range(20), range(1, 2001 // 3 + 1), [3])
    assert_same_rows(packed_df.select("g", "message_no", "n_blocks"), expected)


def test_connected_components_of_chains_stars_and_loops(spark, either_way):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [(0, a, b) for a, b in itertools.pairwise(chain)]
    edges += [(1, 199, leaf) for leaf in range(100, 150)] + [
        (2, 300, 300),
        (2, 301, 302),
    ] * 2
    edges += [(3, rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(40)]
    result = connected_components(
        literal_frame(spark, edges, "part int, a bigint, b bigint")
    )
    assert_same_rows(result, components(edge[1:] for edge in edges).items())


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_key(spark, k):
    df = spark.range(4000).withColumn("hot", col("id") > 1)
    expected = [(1, False, 1), (0, False, 2)] + [
        (4000 - n, True, n) for n in range(1, k + 1)
    ]
    assert_same_rows(top_per_key(df, ["hot"], [desc("id")], k, "place"), expected)


def test_first_and_last_per_key_take_all_columns_from_same_row(spark):
    df = literal_frame(
        spark, [("a", 2, "late"), ("a", 1, None)], "k string, n int, note string"
    )
    assert to_tuples(first_per_key(df, ["k"], ["n"], seen=count("*"))) == [
        ("a", 1, None, 2)
    ]
    assert to_tuples(last_per_key(df, ["k"], ["n"])) == [("a", 2, "late")]


def test_least_squares_with_collinear_features_and_few_rows(frame, points):
    features = [lit(1), col("size"), 2 * col("size") + 3, lit(0), col("id") * 1e9]
    coefs = dict(to_tuples(fit_least_squares(frame, "g", features, col("v"))))
    for group, rows in group_rows(points, 0).items():
        _, ids, size, y = (np.array(column) for column in zip(*rows))
        x_reduced = np.column_stack([size * 0 + 1, size, ids])
        x_full = np.column_stack(
            [size * 0 + 1, size, 2 * size + 3, size * 0, ids * 1e9]
        )
        assert x_full @ coefs[group] == pytest.approx(
            x_reduced @ np.linalg.lstsq(x_reduced, y)[0]
        )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    keys_df = spark.range(40_000).select("id", concat(lit("link-"), "id").alias("key"))
    bloom_filter = BloomFilter.load(
        BloomFilter.build(keys_df.filter("id < 20000"), "key").words
    )
    absent_ids = [
        row[0] for row in to_tuples(bloom_filter.certainly_absent(keys_df, "key"))
    ]
    assert min(absent_ids) >= 20_000 and len(absent_ids) > 19_900
    empty_filter = BloomFilter.load(BloomFilter.build(keys_df.limit(0), "key").words)
    assert empty_filter.certainly_absent(keys_df, "key").count() == 40_000
