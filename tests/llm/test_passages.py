"""Repeated passages against brute force, on texts made up for the test."""

import random
from collections import defaultdict

from tallyclock.llm.passages import repeated_passages


def covered_words(texts, n=50):
    """The words of each document that lie in a run of ``n`` words some other document has."""
    holders = defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - n + 1):
            holders[tuple(words[k : k + n])].add(i)
    found = defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - n + 1):
            if len(holders[tuple(words[k : k + n])]) > 1:
                found[i].update(range(k, k + n))
    return found


def test_equals_brute_force_wherever_the_suffixes_are_cut(spark):
    """Documents share pieces of 10 to 120 words in many contexts; one piece is in a third of them."""
    rng = random.Random(3)
    piece = lambda: [f"w{rng.randrange(3000)}" for _ in range(rng.choice([10, 30, 45, 49, 50, 51, 60, 120]))]
    pool = [piece() for _ in range(40)]
    texts = {}
    for i in range(400):
        parts = [rng.choice(pool) if rng.random() < 0.6 else piece() for _ in range(rng.randrange(1, 7))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts) + 1), pool[0] + pool[1])
        texts[i] = [w for p in parts for w in p]
    texts |= {400 + i: texts[i] for i in range(20)} | {500: ["same"] * 300, 501: ["same"] * 70, 502: []}
    rows = [(i, "é " + " \n".join(words), "x") for i, words in texts.items()]
    texts = {i: ["é", *words] for i, words in texts.items()}
    whole = {i: text for i, text, _ in rows}
    want = covered_words(texts)

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    for coalesced in ("true", "false"):
        spark.conf.set(setting, coalesced)
        found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)).collect()
        got = defaultdict(set)
        for r in found:
            first = len(whole[r.doc_id][: r.start].split())
            got[r.doc_id].update(range(first, first + r.n_words))
            assert r.other_id != r.doc_id and r.other_id in want
            assert whole[r.doc_id][r.start : r.end].split() == texts[r.doc_id][first : first + r.n_words]
        assert got == want
    spark.conf.set(setting, before)
