"""Tests for graph algorithms on inputs that need many iterations to converge."""

import pytest

from halfstar.operators import connectivity
from tests.compare import to_sorted_rows
from tests.samples import TRAIN


def make_chain_graph(n_users, first_item=0):
    """Build ratings that form a chain, with each user connecting two consecutive items."""
    users = range(first_item, first_item + n_users)
    return [(user, user + offset, 3) for user in users for offset in (0, 1)]


def test_long_chain_forms_one_connected_component(ratings_of):
    ratings = ratings_of(
        [
            *make_chain_graph(150),
            *make_chain_graph(2, first_item=500),
            (150, 900, 3),
            (150, 900, 4),
        ]
    )
    sizes = (
        connectivity.find_item_components(ratings)
        .groupBy("component_id", "n_items", "n_users")
        .count()
    )
    assert to_sorted_rows(sizes) == [(0, 151, 150, 151), (500, 3, 2, 3), (900, 1, 1, 1)]


def test_k_core_iteratively_prunes_dangling_chain(ratings_of, written_tables):
    cycle = [(user, item, 3) for user in (-1, -2) for item in (0, -1)]
    core = connectivity.find_k_core(
        ratings_of([*cycle, *cycle, *make_chain_graph(12)]), min_items=2, min_users=2
    )
    assert to_sorted_rows(core) == [
        ("item", -1, 2),
        ("item", 0, 2),
        ("user", -2, 2),
        ("user", -1, 2),
    ]
    assert sum("other_id" in columns for columns, _ in written_tables) == 1
