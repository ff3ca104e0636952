"""Category transitive closure and IP range lookup tests for edge cases the sample tables lack."""

import random

from clickprep.operators.geolocation import with_region
from clickprep.operators.hierarchy import find_category_ancestors
from clickprep.schemas import LONG, TEXT, columns
from tests.support import to_multiset, frame


def test_finds_all_ancestors_in_deep_chain_ending_in_cycle(spark):
    last_node, cycle_start = 150, 140
    parents = {node: node + 1 for node in range(last_node)} | {last_node: cycle_start}
    tree_df = frame(
        spark,
        "category_tree",
        [(node, node, parent) for node, parent in parents.items()],
    )

    expected = set()
    for node in parents:
        path = [node]
        while parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected |= {
            (node, ancestor, distance, ancestor >= cycle_start)
            for distance, ancestor in enumerate(path)
        }
    actual = to_multiset(
        find_category_ancestors(tree_df),
        "ctgr_seq",
        "ancestor_seq",
        "distance",
        "in_cycle",
    )
    assert actual == dict.fromkeys(expected, 1)


def test_selects_narrowest_ip_range_at_every_boundary(spark):
    rng = random.Random(3)
    ranges = []
    for bits in [*range(32)] * 4:
        first = 2**31 - rng.randrange(2**bits + 20) % 2**31
        ranges.append((first, first + rng.randrange(2**bits), rng.choice("abcdef")))
    boundary_ips = {
        bound + offset
        for *bounds, _ in ranges
        for bound in bounds
        for offset in (-1, 0, 1)
    }

    def get_expected_region(ip_number):
        matches = [
            (last - first, region)
            for first, last, region in ranges
            if first <= ip_number <= last
        ]
        return min(matches, default=(0, None))[1]

    geolocated_df = with_region(
        frame(
            spark, columns(ip_number=LONG), [(ip_number,) for ip_number in boundary_ips]
        ),
        frame(spark, columns(first=LONG, last=LONG, region=TEXT), ranges),
    )
    assert to_multiset(geolocated_df) == {
        (ip_number, get_expected_region(ip_number)): 1 for ip_number in boundary_ips
    }
