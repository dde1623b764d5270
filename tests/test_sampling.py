"""Tests for exact-size sampling and train/test splits."""

import random
from collections import Counter
from math import ceil, sqrt

import pytest
from pyspark.sql.functions import desc, expr

from plaintscope.operators import sampling
from plaintscope.operators.selection import KeyRanks, keep_lowest
from plaintscope.queries import relief as queries
from plaintscope.runtime.session import create_local_df
from tests.builders import read_input
from tests.comparing import as_tuples, assert_same_rows, sample_key, run_reference_query


def ids(spark, complaint_ids):
    return create_local_df(spark, zip(complaint_ids), "complaint_id BIGINT")


def collect_sorted_ids(df):
    return sorted(row.complaint_id for row in df.collect())


def test_sample_keys_match_splitmix64_across_int64_range(spark):
    assert [sample_key(n) for n in (0, 1, 101)] == [
        0,
        6238072747940578789,
        12093438059053515543,
    ]
    rng = random.Random(1)
    complaint_ids = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(3000)),
    ]
    keyed_df = sampling.stable_samples(
        sampling.with_fold(ids(spark, complaint_ids), 7), [5000]
    )
    assert_same_rows(
        [
            (row.complaint_id, int(row.sample_key), row.fold)
            for row in keyed_df.collect()
        ],
        [(i, sample_key(i), sample_key(i) % 7) for i in complaint_ids],
    )


@pytest.mark.parametrize("size", [0, 1, 77, 500, 501])
def test_stable_sample_selects_lowest_hashes_regardless_of_partitioning(spark, size):
    sample_df = sampling.stable_sample(
        ids(spark, range(500)).repartition(3 + size % 5), size
    )
    assert collect_sorted_ids(sample_df) == sorted(
        sorted(range(500), key=sample_key)[:size]
    )


def test_incremental_merge_matches_sample_of_full_dataset(spark):
    sample_df = ids(spark, [])
    for batch in (range(300, 310), range(0), range(200), range(200, 300)):
        sample_df = sampling.merge_sample(ids(spark, batch), sample_df, 40)
    assert collect_sorted_ids(sample_df) == sorted(
        sorted(range(310), key=sample_key)[:40]
    )


def test_merge_keeps_duplicate_ids_and_prefers_existing_row_at_cutoff(spark):
    first_id, second_id, third_id = sorted([1, 2, 3], key=sample_key)
    ids_df = ids(spark, [first_id, second_id, third_id])
    merged_df = sampling.merge_samples(ids_df, ids_df, [3]).select(
        "complaint_id", "origin"
    )
    assert_same_rows(
        merged_df,
        [(first_id, "existing"), (first_id, "batch"), (second_id, "existing")],
    )


def test_key_ranks_finds_cutoffs_when_keys_share_leading_bits(spark):
    keys_df = spark.range(-50_000, 50_000).selectExpr(
        "id * 3 AS key", "id % 2 = 0 AS is_even"
    )
    ranks = KeyRanks(keys_df, "key", "is_even")
    assert ranks.sizes == {True: 50_000, False: 50_000}
    cutoffs = ranks.cutoffs([(True, 1), (True, 40_000), (False, 50_000)])
    assert [cutoff.key for cutoff in cutoffs] == [-150_000, 3 * 29_998, 3 * 49_999]


def test_keep_lowest_breaks_ties_at_cutoff_to_return_exact_size(spark):
    df = spark.range(60_000).withColumn("key", expr("if(id < 5, -1L, 7L)"))
    selected_df = keep_lowest(df, "key", [8], [desc("id")])
    assert sorted(row.id for row in selected_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        59_997,
        59_998,
        59_999,
    ]


def test_proportional_allocation_uses_largest_remainder_method():
    assert sampling.allocate_proportionally(3, {0: 8, 1: 3}) == {0: 2, 1: 1}
    assert sampling.allocate_proportionally(1, {0: 2, 1: 2}) == {0: 1, 1: 0}
    assert sampling.allocate_proportionally(0, {}) == {}


def get_months_by_id(data_dir):
    rows = read_input(data_dir, "complaints")
    return {row["complaint_id"]: row["date_received"].replace(day=1) for row in rows}


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_cap_rows_returns_uniform_sample_of_exact_size(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labelled_rows = as_tuples(run_reference_query(data_dir, "label_outcomes"))
    months_by_id = get_months_by_id(data_dir)
    result = as_tuples(queries.cap_rows(spark, data_dir))

    for size in (150_000, 1000):
        sampled_rows = [row[1:] for row in result if row[0] == size]
        assert (
            len(set(sampled_rows)) == len(sampled_rows) == min(size, len(labelled_rows))
        )
        assert set(sampled_rows) <= set(labelled_rows)
        for key_fn in (
            lambda row: row[-1],
            lambda row: row[1],
            lambda row: months_by_id[row[0]],
        ):
            sample_counts = Counter(map(key_fn, sampled_rows))
            for value, count in Counter(map(key_fn, labelled_rows)).items():
                proportion_diff = sample_counts[value] / len(
                    sampled_rows
                ) - count / len(labelled_rows)
                assert abs(proportion_diff) <= 2.5 / sqrt(len(sampled_rows))


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_stratified_split_has_exact_sizes_and_no_date_bias(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labelled_table = run_reference_query(data_dir, "label_outcomes")
    months_by_id = get_months_by_id(data_dir)
    split_rows = as_tuples(queries.stratified_split(spark, data_dir))
    outcomes = labelled_table.select(["complaint_id", "received_relief"])
    assert_same_rows([row[:2] for row in split_rows], outcomes)

    test_rows = [row for row in split_rows if row[2] == "test"]
    assert len(test_rows) == ceil(len(split_rows) / 5)
    for label, size in Counter(row[1] for row in split_rows).items():
        assert (
            abs(
                sum(row[1] == label for row in test_rows)
                - len(test_rows) * size / len(split_rows)
            )
            <= 0.5
        )
    test_counts = Counter(months_by_id[row[0]] for row in test_rows)
    for month, size in Counter(months_by_id[row[0]] for row in split_rows).items():
        assert abs(
            test_counts[month] / size - len(test_rows) / len(split_rows)
        ) <= 2 / sqrt(size)


def test_sampling_depends_on_seed_but_not_row_order(spark):
    labelled_df = ids(spark, range(35)).withColumn("label", expr("complaint_id % 2"))

    def get_sampled_ids(df, seed):
        split_df = sampling.stratified_split(df, "label", seed=seed)
        return collect_sorted_ids(
            split_df.filter("split = 'test'")
        ), collect_sorted_ids(sampling.cap_rows(df, 9, seed))

    assert get_sampled_ids(labelled_df, 1) == get_sampled_ids(
        labelled_df.orderBy(desc("complaint_id")), 1
    )
    assert all(
        left != right
        for left, right in zip(
            get_sampled_ids(labelled_df, 1), get_sampled_ids(labelled_df, 2)
        )
    )
    assert len(get_sampled_ids(labelled_df, 1)[0]) == 7
