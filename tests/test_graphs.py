"""Graph operators against plain Python, on random and on extreme links."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations, permutations

import pytest

from relata.operators import graphs, packed_links
from relata.operators.graphs import components, fewest_steps, influence, most_shared, pairs_around, shared_neighbours
from relata.sources import store


def links_of(spark, pairs):
    return spark.createDataFrame(pairs, "a long, b long")


def reached(pairs, start):
    """Steps to every item, breadth first."""
    onward = defaultdict(list)
    for a, b in pairs:
        onward[a].append(b)
    steps, waiting = {start: 0}, deque([start])
    while waiting:
        a = waiting.popleft()
        for b in onward[a]:
            if b not in steps:
                steps[b] = steps[a] + 1
                waiting.append(b)
    return steps


def some_pairs(seed, items, n):
    rng = random.Random(seed)
    return [(rng.randrange(items), rng.randrange(items)) for _ in range(n)]


CASES = [
    [],
    [(5, 5)],
    some_pairs(1, 40, 30),
    some_pairs(2, 25, 60) * 2,
    [(i, i + 1) for i in range(70)],
    [(i + 1, i) for i in range(30)] + [(0, 30), (50, 7), (51, 51)],
]


@pytest.mark.parametrize("pairs", CASES, ids=range(len(CASES)))
def test_components(spark, pairs):
    both = pairs + [(b, a) for a, b in pairs]
    expected = {(a, min(reached(both, a))) for pair in pairs for a in pair if pair[0] != pair[1]}
    assert {tuple(r) for r in components(links_of(spark, pairs)).collect()} == expected


@pytest.mark.parametrize("pairs", CASES, ids=range(len(CASES)))
def test_fewest_steps(spark, pairs):
    items = {a for pair in pairs for a in pair}
    expected = sorted((a, b, n) for a in items for b, n in reached(pairs, a).items() if a != b)
    assert sorted(tuple(r) for r in fewest_steps(links_of(spark, pairs)).collect()) == expected


@pytest.mark.parametrize("block", [3, 2000])
def test_shared_neighbours_of_hubs(spark, block):
    """Item 0 is linked to all others, so its links are dealt into many small blocks."""
    friends = {tuple(sorted(p)) for p in some_pairs(4, 30, 60) if p[0] != p[1]} | {(0, i) for i in range(1, 30)}
    around = defaultdict(set)
    for a, b in friends:
        around[a].add(b)
        around[b].add(a)
    expected = Counter(pair for members in around.values() for pair in combinations(sorted(members), 2) if pair not in friends)
    both = links_of(spark, [*friends, *[(b, a) for a, b in friends]])
    found = {(r["a"], r["b"]): r["shared"] for r in shared_neighbours(both, block).collect()}
    assert found == expected and len(found) > 300


@pytest.mark.parametrize("hubs", [0, 2, 8])
def test_most_shared_counts_hubs_without_their_pairs(spark, hubs):
    """Five hubs are linked to many items each; however many are set apart, the order is that of all pairs."""
    rng = random.Random(6)
    links = {(a, rng.randrange(60)) for a in range(40) for _ in range(4)}
    links |= {(100 + hub, b) for hub in range(5) for b in range(80) if rng.random() < 0.2 + 0.15 * hub}
    around = defaultdict(set)
    for a, b in links:
        around[a].add(b)
    shared = Counter(pair for members in around.values() for pair in permutations(members, 2))
    for k in (1, 7, 100):
        expected = []
        for item in {a for a, _ in shared}:
            others = sorted((-n, b) for (a, b), n in shared.items() if a == item)[:k]
            expected += [(item, b, -n, place) for place, (n, b) in enumerate(others, 1)]
        found = most_shared(links_of(spark, [*links]), k, block=10, hubs=hubs).select("item", "other", "shared", "position")
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_most_shared_does_not_list_the_pairs_around_a_hub(spark, monkeypatch):
    listed = []

    def counted(links, block):
        listed.append(pairs_around(links, block).count())
        return pairs_around(links, block)

    monkeypatch.setattr(graphs, "pairs_around", counted)
    links = links_of(spark, [(1, b) for b in range(3000)] + [(2, 5), (2, 2999)])
    found = most_shared(links, 2, block=1000).where("item = 5").orderBy("position").select("other", "shared").collect()
    assert listed == [1] and [tuple(r) for r in found] == [(2999, 2), (0, 1)]


@pytest.mark.parametrize("pairs", [CASES[0], CASES[3], CASES[5]])
def test_influence_is_the_fixed_point(spark, pairs):
    pairs = sorted({(a, b) for a, b in pairs if a != b})
    found = {r["item"]: r["influence"] for r in influence(links_of(spark, pairs)).collect()}
    assert found.keys() == {a for pair in pairs for a in pair}
    if not pairs:
        return
    out = Counter(a for a, _ in pairs)
    idle = sum(x for item, x in found.items() if item not in out)
    for item, value in found.items():
        linked = sum(found[a] / out[a] for a, b in pairs if b == item)
        assert value == pytest.approx(0.15 / len(found) + 0.85 * (linked + idle / len(found)), rel=2e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_influence_across_many_blocks_and_parts_of_a_hub(spark, monkeypatch):
    """Items 0 and 1 write to very many, and nearly all write to item 2."""
    pairs = {(hub, b) for hub in (0, 1) for b in range(2, 90)} | {(a, 2) for a in range(90) if a % 7} | set(some_pairs(8, 90, 200))
    links = links_of(spark, sorted((a, b) for a, b in pairs if a != b))
    expected = dict(influence(links).collect())
    monkeypatch.setattr(packed_links, "BLOCK", 8)
    monkeypatch.setattr(packed_links, "HUB", 20)
    packed = packed_links.PackedLinks(links, 0.85)
    assert packed.blocks == 12 and packed.packed.count() > 12
    assert dict(influence(links).collect()) == pytest.approx(expected, rel=1e-3)


def test_influence_of_many_groups_takes_no_more_rounds_than_of_one(spark, monkeypatch):
    written = []

    def folder(spark, label):
        written.append(label)
        return new_folder(spark, label)

    new_folder = store.new_folder
    monkeypatch.setattr(store, "new_folder", folder)
    group = sorted({(a, b) for a, b in some_pairs(3, 30, 120) if a != b})
    tables = []
    for groups in (1, 1000):
        written.clear()
        links = links_of(spark, group).crossJoin(spark.range(groups)).selectExpr("a + 100 * id AS a", "b + 100 * id AS b")
        assert influence(links).count() == groups * len({item for pair in group for item in pair})
        tables.append(len(written))
    assert tables[0] == tables[1]
