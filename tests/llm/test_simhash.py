"""SimHash groups against brute force over all pairs."""

import random
import re

import numpy as np
import xxhash

from tallyclock.llm import simhash

DOCS = "doc_id long, text string, fingerprint string, key int, label int"


def documents(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DOCS)


def slow_fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits=3):
    """Lowest index reachable from each fingerprint."""
    label = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_of_odd_texts():
    rng = random.Random(5)
    texts = ["", " \t\r\n", "one", "One two", "one two three", "É é x  Y\x0bz w", "same " * 50_000]
    texts += [" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in (4, 5, 40, 300)]
    for text in texts:
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_close_pairs_are_complete(spark):
    rng = random.Random(6)
    prints = {0, 2**64 - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(12)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    for bits in (1, 2, 3):
        found = {frozenset((r.src % 2**64, r.dst % 2**64)) for r in simhash.close_pairs(rows, bits).collect()}
        assert found == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(1, None), (2, ""), (3, " \n"), (None, "one"), (9, "one"), (9, "one"), (10, "Two words")]
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(200)]
        for member in range(10):
            words = list(base)
            for _ in range(member // 3):
                words[rng.randrange(200)] = "new"
            rows.append((100 + 10 * family + member, " ".join(words)))
    found = simhash.simhash_groups(documents(spark, rows)).collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    label = slow_groups(prints)
    least = {g: min((i for (i, _), k in zip(rows, label) if k == g and i is not None), default=None) for g in set(label)}
    expected = sorted(((i, p, least[g]) for (i, _), p, g in zip(rows, prints, label)), key=str)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=str) == expected
    assert len(set(label)) < 100
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_many_copies_are_looked_up_once(spark):
    docs = documents(spark, [(i, "the same text in a great many documents") for i in range(5000)])
    assert simhash.simhash_groups(docs).select("component_id").distinct().collect() == [(0,)]


def test_bits_set_in_half_the_runs_stay_zero():
    half = np.array([xxhash.xxh64_intdigest(run, 42) for run in (b"a b c", b"b c d")], np.uint64)
    assert simhash.fingerprint(b"a b c d") == int(half[0] & half[1])
