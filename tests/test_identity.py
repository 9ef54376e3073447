"""Tests for entity resolution: matching accounts that belong to the same company."""

import random
from itertools import combinations
from os.path import commonprefix

from ebbtide.operators.identity import build_identity_groups, find_returning_customers
from ebbtide.operators.similar_names import MIN_KEY_LENGTH, find_similar_names
from tests.rows import at, make_billing, collect_rows


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([left, right]))
    return left != right and longer[prefix_len + 1 :] in (
        shorter[prefix_len:],
        shorter[prefix_len + 1 :],
    )


def test_finds_all_pairs_at_edit_distance_one_for_any_length_and_position(spark):
    rng, alphabet = random.Random(0), "abé\U0001f680"
    names = set()
    for length in [11, 12, 15, 16, 17, 24, 64, 65, 81, 3000]:
        name = "".join(rng.choices(alphabet, k=length))
        for pos in {0, 7, 8, 9, length - 1, length, rng.randrange(length)}:
            prefix, char = name[:pos], rng.choice(alphabet)
            names |= {
                name,
                prefix + name[pos + 1 :],
                prefix + char + name[pos:],
                prefix + char + name[pos + 1 :],
            }
    accounts = list(enumerate(sorted(names)))
    eligible = [(key, name) for key, name in accounts if len(name) >= MIN_KEY_LENGTH]
    expected = [
        (a, b, left, right)
        for (a, left), (b, right) in combinations(eligible, 2)
        if is_one_edit_apart(left, right)
    ]
    same_name_accounts = [(key + 1000, f"{name}, Inc.") for key, name in accounts]
    assert len(expected) > 100
    assert (
        collect_rows(
            find_similar_names(make_billing(spark, [], accounts + same_name_accounts))
        )
        == expected
    )


def test_internal_accounts_and_placeholder_names_do_not_link_accounts(spark):
    accounts = [
        (1, "Northwind", None, None, 2),
        (2, "Demo parent", None, None, 3),
        (3, "Southwind"),
        (4, "N/A", None, None, 3),
        (5, "N/A"),
        (6, "southwind ltd", None, None, 404),
    ]
    groups_df = build_identity_groups(make_billing(spark, [], accounts))
    assert collect_rows(groups_df) == [
        (1, 1, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 5, 1),
        (6, 3, 3),
    ]


def test_own_backdated_churns_do_not_mask_churns_of_same_name_accounts(spark):
    accounts = [
        (1, "Northwind", "2020-01-01"),
        (2, "Northwind", "2024-02-01"),
        (3, "NORTHWIND Co", "2024-05-01"),
    ]
    churns = [
        (1, "2024-02-01"),
        (2, "2024-02-01"),
        (3, "2024-03-01"),
        (3, "2024-04-01"),
        (1, "2024-05-01"),
    ]
    rows = [
        (key, account_id, 1, "cancelled", "2020-01-01", end)
        for key, (account_id, end) in enumerate(churns)
    ]
    assert collect_rows(
        find_returning_customers(make_billing(spark, rows, accounts))
    ) == [(3, "northwind", 1, at("2024-02-01"))]
