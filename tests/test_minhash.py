"""Tests for the stages of MinHash near-duplicate detection and their shuffle volume."""

import random
from itertools import combinations

from corate.analytics import campaigns
from corate.operators import minhash
from corate.scale import sizing
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.traffic import shuffled

_RNG = random.Random(0)
SETS = {owner: set(_RNG.sample(range(60), 12)) for owner in range(40)}
SETS |= {100 + shift: set(range(shift, shift + 17)) for shift in range(6)}


def members(spark):
    rows = [
        (owner, member) for owner, member_set in SETS.items() for member in member_set
    ]
    return make_df(spark, rows, "owner bigint, member bigint")


def test_hashing_shuffles_each_member_once(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SMALLEST_TASK", 1e-9)
    members_df = members(spark)
    assert shuffled(minhash.band_buckets(members_df, 0.7), "Records") == [
        members_df.count()
    ]


def test_large_set_path_produces_same_buckets(spark, monkeypatch):
    expected = collect_rows(minhash.band_buckets(members(spark), 0.7))
    monkeypatch.setattr(minhash, "LARGE_SET", 12)
    assert_rows_equal(minhash.band_buckets(members(spark), 0.7), expected)


def test_pruning_drops_false_positives_and_keeps_true_pairs(spark):
    pairs = list(combinations(SETS, 2))
    candidates = make_df(spark, pairs, "owner_a bigint, owner_b bigint")
    retained_pairs = {
        row[:2]
        for row in collect_rows(
            minhash.prune_candidate_pairs(candidates, members(spark), 0.7)
        )
    }
    true_pairs = {
        (a, b)
        for a, b in pairs
        if len(SETS[a] & SETS[b]) / len(SETS[a] | SETS[b]) >= 0.7
    }
    assert (
        (100, 103) in true_pairs
        and true_pairs <= retained_pairs
        and len(retained_pairs) < len(pairs) / 20
    )


def test_find_shared_buckets_drops_single_owner_buckets(spark):
    rows = [(5, 1), (3, 1), (4, 2), (5, 3), (6, 3), (7, 4)]
    shared_buckets = minhash.find_shared_buckets(
        make_df(spark, rows, "owner bigint, bucket bigint")
    )
    assert_rows_equal(shared_buckets, [(5, 1, 3), (3, 1, 3), (5, 3, 5), (6, 3, 5)])


def test_dissimilar_users_in_hot_bucket_are_pruned_before_verification(
    spark, monkeypatch
):
    histories = {user: range(10 * user, 10 * user + 10) for user in range(100)} | {
        100: range(50, 59)
    }
    rows = [
        (user, movie, 4.0) for user, history in histories.items() for movie in history
    ]
    cells = make_df(spark, rows, "user_id bigint, item_id bigint, mean_rating double")
    candidate_counts = []

    def assign_single_bucket(members_df, _threshold):
        return members_df.selectExpr("owner", "0L AS bucket").distinct()

    def spy_confirm(candidates, *args):
        candidate_counts.append(candidates.count())
        return minhash.confirm(candidates, *args)

    monkeypatch.setattr(campaigns, "band_buckets", assign_single_bucket)
    monkeypatch.setattr(campaigns, "confirm", spy_confirm)
    assert_rows_equal(
        campaigns._cluster_near_duplicate_users(cells, 0.7, 8), [(5, 5), (100, 5)]
    )
    assert sum(candidate_counts) < 2 * len(histories)
