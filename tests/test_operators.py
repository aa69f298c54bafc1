"""Test operators against brute-force results, exercising the code paths used for large inputs."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    to_sorted_tuples,
)
from tickerstar.etl.constraints import find_primary_key_violations
from tickerstar.etl.star import with_dimension_columns
from tickerstar.model import COMPANY, NAME_COLUMNS
from tickerstar.operators.clipping import sigma_clip
from tickerstar.operators.components import find_component_roots
from tickerstar.operators.numbering import number_rows, number_sorted
from tickerstar.operators.ranking import exact_median, rank_values
from tickerstar.operators.sets import prefilter_stored
from tickerstar.operators.similarity import find_similar_pairs
from tickerstar.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    estimated_bytes,
    fits_broadcast,
    is_large,
)
from tickerstar.operators.skew import with_preceding_max, assign_range_ids, lookup
from tickerstar.sources.scratch import materialize
from tickerstar.sources.store import TableStore


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize(
    "n_sparse", [100, 2000], ids=["listed blocks", "nested blocks"]
)
def test_numbering_is_dense_for_clustered_sparse_and_negative_ids(
    large_spark, rng, n_sparse
):
    ids = {
        *range(-300, 900, 2),
        *(rng.randrange(-(1 << 63), 1 << 63) for _ in range(n_sparse)),
    }
    df = make_df(large_spark, "id bigint", [(value,) for value in ids]).repartition(5)
    numbered_df = number_rows(df, ["id"], "n", 10, block_bits=4)
    assert_same_rows(numbered_df, enumerate(sorted(ids), 10))


def test_salted_lookup_matches_plain_join_and_distributes_hot_key(large_spark, rng):
    rows = [(i, None if i % 3 == 0 else rng.randrange(500)) for i in range(6000)]
    lookup_rows = [(None, -1), *((key, 2 * key) for key in range(400))]
    session = large_spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = lookup(
        make_df(session, "id bigint, key bigint", rows),
        make_df(session, "key bigint, value bigint", lookup_rows),
        ["key"],
        null_safe=True,
    )
    rows_with_partition = to_sorted_tuples(
        joined_df.selectExpr("*", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:3] for row in rows_with_partition],
        [(*row, dict(lookup_rows).get(row[1])) for row in rows],
    )
    assert max(Counter(row[3] for row in rows_with_partition).values()) < len(rows) / 6


def test_highly_compressed_table_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "100000")

    def make_table(text_length):
        ids_df = session.range(1000, numPartitions=1)
        return materialize(ids_df.selectExpr("id", f"space({text_length}) AS text"))

    assert fits_broadcast(make_table(10))
    assert not is_large(make_table(500)) and not fits_broadcast(make_table(500))


def test_dimension_with_long_repeated_name_is_not_broadcast_at_default_limit(
    spark, path
):
    companies_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id AS company_key",
        *(f"repeat('X', {n}) AS {name}" for name, n in zip(NAME_COLUMNS, (4500, 1, 1))),
    )
    facts_df = spark.range(10**8).selectExpr("id", "id AS company_key")
    store = TableStore(spark, path).copy_from({COMPANY: companies_df}, [COMPANY])
    for star in (store, {COMPANY: materialize(companies_df)}):
        assert estimated_bytes(star[COMPANY]) < 512 << 10 and not fits_broadcast(
            star[COMPANY]
        )
        plan = (
            with_dimension_columns(facts_df, star, NAME_COLUMNS)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert "Broadcast" not in plan


def test_prefilters_large_table_by_small_batch_keys(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    stored_df = session.range(5000).selectExpr(
        "nullif(id, 7) AS key", "CAST(id AS double) AS x"
    )
    batch_df = make_df(
        session, "key bigint, x double", [(None, 7.0), (0, -0.0), (3, 4.0), (3, 4.0)]
    )
    assert_same_rows(
        prefilter_stored(stored_df, batch_df, ["key", "x"]), [(0, 0.0), (None, 7.0)]
    )
    assert prefilter_stored(stored_df, stored_df, ["key"]) is stored_df


def test_preceding_max_propagates_across_hot_key_blocks(spark, rng):
    rows = [
        (
            i,
            "hot" if i % 3 == 0 else str(rng.randrange(300)),
            rng.choice([None, i - rng.randrange(400)]),
        )
        for i in range(3000)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in rows:
        expected.append(
            (
                *row,
                max((v for v in values_by_key[row[1]] if v is not None), default=None),
            )
        )
        values_by_key[row[1]].append(row[2])
    df = make_df(spark, "id bigint, key string, value bigint", rows)
    result_df = with_preceding_max(
        df, key="key", order=["id"], block="id DIV 7", value="value", name="top"
    )
    assert_same_rows(result_df, expected)


@pytest.fixture
def groups(rng):
    return {
        None: [rng.gauss(0, 50) for _ in range(200)] + [1e7, 1e5, 1e4, 900.0, -700.0],
        "ties": [0.0] * 90
        + [rng.choice([1.0, 1.01, 1.02]) for _ in range(90)]
        + [50.0],
        "apart": [-1e100, 1e-300, 2.0, 3e100],
        "equal": [0.1] * 30,
        "single": [4.0],
    }


def make_grouped_df(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return make_df(spark, "name string, x double", rows)


@pytest.fixture
def finely_cut(spark):
    """Return a session without AQE coalescing, so small shuffles are partitioned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("crowded", [1000, 2])
def test_exact_median(finely_cut, groups, crowded, monkeypatch):
    monkeypatch.setattr("tickerstar.operators.ranking.CROWDED_BAND", crowded)
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_same_rows(
        exact_median(make_grouped_df(finely_cut, groups), ["name"], "x", "median"),
        expected,
    )


def test_rank_values(finely_cut, groups):
    expected = [
        (name, x, sum(v < x for v in values), sum(v > x for v in values), len(values))
        for name, values in groups.items()
        for x in set(values)
    ]
    assert_same_rows(
        rank_values(make_grouped_df(finely_cut, groups), ["name"], "x"), expected
    )


def test_range_ids_evenly_partition_group_of_nearly_equal_values(finely_cut):
    df = make_grouped_df(finely_cut, {"hot": [1 + n / 1e9 for n in range(4000)]})
    range_ids = [
        row[2]
        for row in sorted(
            to_sorted_tuples(assign_range_ids(df, ["name", "x"], "stretch"))
        )
    ]
    assert range_ids == sorted(range_ids) and max(Counter(range_ids).values()) < 1000


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_sigma_clip_matches_brute_force(request, groups, session):
    expected = []
    for name, values in groups.items():
        inliers, n_rounds = values, 0
        while len(set(inliers)) > 1:
            mean, max_deviation = statistics.mean(inliers), 3 * statistics.stdev(
                inliers
            )
            remaining = [
                value for value in inliers if abs(value - mean) <= max_deviation
            ]
            if remaining == inliers:
                break
            inliers, n_rounds = remaining, n_rounds + 1
        stats = (len(inliers), statistics.mean(inliers), min(inliers), max(inliers))
        expected.append((name, len(values), n_rounds, *stats))
    clipped_df = sigma_clip(
        make_grouped_df(request.getfixturevalue(session), groups), ["name"], "x"
    )
    assert max(row[2] for row in expected) >= 3
    assert_same_rows(clipped_df, expected)


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_sigma_clip_keeps_values_at_exactly_three_sigma_regardless_of_partitioning(
    spark, n_partitions
):
    groups = {
        str(tenths): [value / 10 for value in (*[tenths] * 17, tenths - 6, tenths + 6)]
        for tenths in range(60, 120)
    }
    clipped_df = sigma_clip(
        make_grouped_df(spark, groups).repartition(n_partitions), ["name"], "x"
    )
    assert to_sorted_tuples(clipped_df.select("n_rounds", "n_kept")) == [(0, 19)] * 60


def test_numbering_by_string_key_follows_sort_order(large_spark, rng):
    names = {f"{rng.choice('aAéz')}{rng.randrange(10**6)}" for _ in range(500)}
    numbered_df = number_sorted(
        make_df(large_spark, "name string", zip(names)), ["name"], "n", 1
    )
    assert_same_rows(numbered_df, enumerate(sorted(names), 1))


def test_connected_components_of_long_chains_and_hub(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(200, 300)), (500, 500)]
    edges += [(999, spoke) for spoke in range(600, 700)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    expected += [(node, 600) for node in [*range(601, 700), 999]]
    assert_same_rows(
        find_component_roots(make_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.mark.parametrize(
    "limits", [{}, {"crowded_bucket": 2, "tile_size": 3}], ids=["plain", "crowded"]
)
def test_similar_pairs(spark, rng, limits):
    prefixes = ["".join(rng.choices("ABCDEFGH", k=9)) for _ in range(80)]
    names = [f"{prefix} CONSOLIDATED HOLDINGS" for prefix in prefixes]
    names += [name[:-1] for name in names[:20]] + ["X" + name for name in names[10:30]]
    names += [names[0]] * 40 + ["AB", "AB", "AAA", "AAAA"]
    trigram_sets = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    expected = [
        (a, b, similarity)
        for (a, left), (b, right) in combinations(enumerate(trigram_sets), 2)
        if left and (similarity := len(left & right) / len(left | right)) >= 0.8
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, "key bigint, name string", enumerate(names)), **limits
    )
    assert_same_rows(pairs_df, expected)


def test_primary_key_check_does_not_shuffle_every_valid_key(spark):
    keys = [*range(-100, 20_000), -1, 63, 63, None]
    violations = []
    tables = {COMPANY: make_df(spark, "company_key bigint", zip(keys))}

    def collect_violations():
        violations.extend(
            to_sorted_tuples(
                find_primary_key_violations(tables, [COMPANY]).drop("table_name")
            )
        )

    assert count_shuffled_rows(spark, collect_violations) < 2_000
    assert_same_rows(violations, [(-1, 2), (63, 3), (None, 1)])


def test_primary_key_check_limits_shuffle_with_scattered_duplicates(spark):
    boundary_keys = [-(2**63), 2**63 - 1]
    duplicate_keys = range(-10_000, 10_000, 51)
    keys = [*range(-10_000, 10_000), *duplicate_keys, *boundary_keys * 3]
    violations = []
    tables = {
        COMPANY: make_df(spark, "company_key bigint", zip([*sorted(keys), None, None]))
    }

    def collect_violations():
        violations.extend(
            to_sorted_tuples(
                find_primary_key_violations(tables, [COMPANY]).drop("table_name")
            )
        )

    assert count_shuffled_rows(spark, collect_violations) < 2_500
    assert_same_rows(
        violations,
        [
            *((n, 2) for n in duplicate_keys),
            *((n, 3) for n in boundary_keys),
            (None, 2),
        ],
    )
