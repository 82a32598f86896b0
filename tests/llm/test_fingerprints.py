"""Fingerprint links against a comparison of all pairs, on small texts and numbers made up for these tests."""

import random

import numpy as np
import pytest
import xxhash

from crease.llm import fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of_pairs(prints):
    """The smallest index that each fingerprint reaches over links of up to 3 bits."""
    first = list(range(len(prints)))

    def top(k):
        while first[k] != k:
            k = first[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                first[y] = x
    return [top(k) for k in range(len(prints))]


def test_groups_of_texts_match_all_pairs(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "two words", "é ß Ä", "x " * 30_000]
    for _ in range(20):
        base = rng.choices(words, k=rng.choice([5, 80, 400]))
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\t".join(copy).upper())
    prints = [plain_fingerprint(t) for t in texts]
    rows = [(k, t, "clash", 0) for k, t in enumerate(texts)] + [(None, "one", "", 0), (None, "nothing like it", "", 0), (3, "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long")
    got = fingerprints.fingerprint_groups(docs).collect()
    named = sorted((r[0], r[1] % (1 << 64), r[2]) for r in got if r[0] is not None)
    assert named == sorted([*zip(range(len(texts)), prints, groups_of_pairs(prints)), (3, 0, 0)])
    assert sorted((r[2] is None, r[2]) for r in got if r[0] is None) == [(False, 3), (True, None)]
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("members, visitors", [(1024, 65_536), (16, 65_536), (8, 40)])
def test_trees_lose_no_link(spark, monkeypatch, members, visitors):
    monkeypatch.setattr(fingerprints, "SHARD_MEMBERS", members)
    monkeypatch.setattr(fingerprints, "SHARD_VISITORS", visitors)
    rng = random.Random(members)
    prints = [rng.getrandbits(64) for _ in range(400)]
    for _ in range(500):  # chains and dense groups
        near = rng.choice(prints if rng.random() < 0.5 else prints[:3])
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << bit
        prints.append(near)
    prints = list(dict.fromkeys(prints))
    rows = np.array(prints, np.uint64).view(np.int64).tolist()
    links = fingerprints.fingerprint_links(spark.createDataFrame(list(enumerate(rows)), "doc long, fingerprint long"))
    found = dict(fingerprints.components(links).collect())
    assert [found.get(k, k) for k in range(len(prints))] == groups_of_pairs(prints)
