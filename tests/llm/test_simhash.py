"""Fingerprints, Golay keys and near-duplicate groups against plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from relata.llm.linked_groups import links_within_keys
from relata.llm.simhash import fingerprint, keys_of, near_duplicates, nearest_codeword
from relata.operators.graphs import components


def test_every_word_is_within_three_bits_of_its_codeword():
    nearest = nearest_codeword()
    assert (np.bincount(nearest) == 2048).all()
    assert nearest[0] == 0 and nearest[0b111] == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The cat sat on the mat and the dog sat too".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint("The cat\tsat on the mat AND the  dog sat too\n", 4) % 2**64 == bits
    assert fingerprint("Cat", 4) % 2**64 == xxhash.xxh64_intdigest("cat", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_fingerprints_of_up_to_four_different_bits_share_a_key():
    rng = np.random.default_rng(5)
    own = rng.integers(-(2**63), 2**63, 3000)
    for bits in range(5):
        flips = [sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in own]
        other = (own.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
        shared = [set(zip(*map(np.ndarray.tolist, keys_of(x)), strict=True)) for x in (own, other)]
        assert {place for _, place in shared[0] & shared[1]} == set(range(len(own)))


def brute_groups(prints: list[int], least_ids: list[int | None]) -> list[int | None]:
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 4 and group[i] != group[j]:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    best = {g: min((x for h, x in zip(group, least_ids) if h == g and x is not None), default=None) for g in group}
    return [best[g] for g in group]


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "One", " "]
    for _ in range(12):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)
        for _ in range(rng.randint(1, 9)):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += texts[10:15]
    rows = [(None if i == 7 else i + 100, t, "x") for i, t in enumerate(texts)]
    expected = brute_groups([fingerprint(t, 4) for t in texts], [r[0] for r in rows])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert len({r["component"] for r in found}) < len(texts) - 10
    assert sorted(map(repr, [(r["id"], r["component"]) for r in found])) == sorted(
        map(repr, [(r[0], e) for r, e in zip(rows, expected, strict=True)])
    )


def test_too_many_bits_are_refused_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(docs, most_bits=5)


def test_large_keys_are_compared_in_blocks(spark):
    """A chain of 300 items under one key stays one component when a block holds 40."""
    rows = [(1, i * 10) for i in range(300)] + [(2, 5000), (2, 5010), (3, 7000), (3, 9000)]
    members = spark.createDataFrame(rows, "key long, item long")
    links = links_within_keys(members, 3, lambda v, a, b: np.abs(v[a] - v[b]) <= 10, block=40)
    found = {(r["item"], r["component"]) for r in components(links).collect()}
    assert found == {(i * 10, 0) for i in range(300)} | {(5000, 5000), (5010, 5000)}
