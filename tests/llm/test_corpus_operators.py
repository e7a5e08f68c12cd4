"""Corpus operators on small made-up rows: brute force, round trips, odd rows."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyclock.llm import exact, jaccard, mixing, packing, passages, pii, quality, secrets, top_k, urls

DOCS = "doc_id long, text string, source string, hash string, size int, id long, label int"


def documents(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    full = [(i, t, s, "x", 1, 5, 0) for i, t, s in ((*r, None)[:3] for r in rows)]
    return spark.createDataFrame(full, DOCS)


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "long " * 60_000), (5, "long " * 60_000), (None, "one")]


# --- packing ---------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(spark, tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.choice([0, 3, 40, 900])))) for i in range(1000, 1060)]
    rows += [(1100, "naïve 北京   x<|endoftext|>y 🙂"), *ODD]
    packed = packing.pack_documents(documents(spark, rows), tokenizer, capacity=512).collect()
    reference = Tokenizer.from_file(tokenizer)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.token_ids) == r.length
        assert r.length == 512 or r.piece == 0
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    for doc_id, text in rows[:63]:
        pieces = sorted((r.start, r.token_ids) for r in packed if r.doc_id == doc_id)
        ids = [i for _, p in pieces for i in p]
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(documents(spark, []), tokenizer).count() == 0


def test_very_long_runs_of_blanks(spark, tokenizer):
    """The fast encoding gives up on them."""
    from tokenizers import Tokenizer

    text = "a" + " " * 2_000_000 + "b"
    packed = packing.pack_documents(documents(spark, [(1, text)]), tokenizer).orderBy("start").collect()
    ids = [i for r in packed for i in r.token_ids]
    assert ids == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids + [0]


def test_best_two_fit_fills_bins():
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    bins = packing.best_two_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(lengths[b].sum() for b in bins) <= 100
    assert len(bins) <= 1.02 * lengths.sum() / 100


def test_best_two_fit_replaces_the_smallest():
    # Greedy takes 60 and 30; the 30 makes way for 21 and 19, which fill the bin.
    lengths = np.array([60, 30, 21, 19])
    assert sorted(lengths[packing.best_two_fit(lengths, 100)[0]]) == [19, 21, 60]


# --- mixing ----------------------------------------------------------------


def test_mixing_meets_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 900, "b": 300, "": 600, None: 5}
    rows = [(i, " ".join(words(rng, rng.randrange(1, 9))), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mix = mixing.mix_sources(documents(spark, rows)).toPandas()
    total = mix["size"].sum()
    assert len(mix) == len(rows) and mix["copies"].between(0, 3).all()
    by = mix.assign(taken=mix["size"] * mix["copies"]).groupby("target")["taken"].sum()
    assert all(abs(taken - target) <= 8 for target, taken in by.items())
    assert sum(by.index) == pytest.approx(total)
    again = mixing.mix_sources(documents(spark, rows[::-1])).toPandas()
    assert sorted(zip(mix.doc_id, mix.copies)) == sorted(zip(again.doc_id, again.copies))


def test_mixing_odd_rows(spark):
    assert mixing.mix_sources(documents(spark, ODD)).count() == len(ODD)
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    silent = mixing.mix_sources(documents(spark, [(1, None, "a"), (2, "", None)])).collect()
    assert [r.target for r in silent] == [0, 0]


# --- exact deduplication -----------------------------------------------------


def test_exact_duplicates(spark):
    rows = [*ODD, (9, "one"), (8, "One"), *((i, "same") for i in range(10, 400))]
    found = exact.exact_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert (by[4].keep_id, by[4].group_size, by[4].kept) == (9, 3, False)
    assert by[1].keep_id == by[2].keep_id == 2 and by[8].kept and by[3].group_size == 1
    assert by[10].keep_id == 399 and by[10].group_size == 390
    assert exact.exact_duplicates(documents(spark, [])).count() == 0


def test_index_is_kept_up_to_date(spark):
    def rows(*texts):
        return documents(spark, list(texts)).select("doc_id", exact.text_digest().alias("digest"))

    live = exact.update_index(rows((1, "a"), (2, "b"), (3, "a")))
    live = exact.update_index(rows((4, "b"), (5, "c")), live, rows((0, "a"), (0, "z"))).collect()
    assert sorted((r.keep_id, r.group_size) for r in live) == [(4, 2), (5, 1)]


def test_cuckoo_filter_grows_and_forgets():
    rng, index, model = random.Random(4), exact.LiveDigests(4), {}
    for _ in range(30_000):
        digest = rng.randrange(8000).to_bytes(2, "little") * 16
        if rng.random() < 0.3:
            assert index.delete(digest) == (model.pop(digest, None) is not None)
        else:
            index.put(digest, model.setdefault(digest, len(model)))
    assert dict(index.items()) == model and index.size == len(model)
    assert index.get(b"\xff" * 32) is None


# --- Jaccard join ------------------------------------------------------------


def brute_groups(rows, n, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    label = [i for i, _ in rows]
    changed = True
    links = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


@pytest.mark.parametrize("n, percent", [(5, 80), (4, 85)])
def test_jaccard_groups_equal_brute_force(spark, n, percent):
    rng, rows = random.Random(n), []
    common = words(rng, 30)
    for size in (7, 15, 40, 150):
        for _ in range(4):
            text = words(rng, size)
            for k in range(8):  # copies with more and more changed words
                copy = list(text)
                for _ in range(k * size // 120 + (k > 4)):
                    copy[rng.randrange(size)] = f"x{rng.random()}"
                rows.append((len(rows), " ".join(copy)))
            rows.append((len(rows), " ".join(common + text)))
    rows += [(1000, None), (1001, "A b"), (1002, "a B"), (1003, "a"), (1004, " "), (1005, "")]
    found = jaccard.jaccard_groups(documents(spark, rows), n, percent).collect()
    assert sorted(map(tuple, found)) == brute_groups(rows, n, percent)


def test_jaccard_links_away_from_the_centre_of_a_family(spark):
    """Branches of one text, most too far from it to be linked, each with close copies of its own."""
    rng, rows = random.Random(3), []
    base, spare = words(rng, 150), words(rng, 6)
    for branch in range(60):
        text = list(base)
        for _ in range(branch % 12 + 2):
            text[rng.randrange(0, 150, 3)] = rng.choice(spare)
        for _ in range(3):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            text[rng.randrange(150)] = rng.choice(spare)
    rng.shuffle(rows)
    found = jaccard.jaccard_groups(documents(spark, rows), 4, 85).collect()
    expected = brute_groups(rows, 4, 85)
    assert len({group for _, _, group in expected}) > 10
    assert sorted(map(tuple, found)) == expected


def test_jaccard_odd_rows(spark):
    found = jaccard.jaccard_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.component_id for r in found if r.doc_id is None} == {4}
    assert jaccard.jaccard_groups(documents(spark, [])).count() == 0


# --- repeated passages ---------------------------------------------------------


def test_repeated_passages(spark):
    rng = random.Random(5)
    shared, short = words(rng, 55), words(rng, 45)
    texts = [words(rng, 120) for _ in range(12)]
    for k in (0, 1, 2):
        texts[k][20 + k : 20 + k] = shared
    texts[2] += words(rng, 9) + shared
    texts[3][5:5] = texts[4][9:9] = short
    texts[5] += texts[5]  # repeats only itself
    texts[6] = texts[7]
    rows = [(i, "  ".join(t)) for i, t in enumerate(texts, 10)]
    found = passages.repeated_passages(documents(spark, rows + ODD)).collect()
    places = sorted((r.doc_id, r.start, r.end, r.n_words) for r in found)
    assert [(p[0], p[3]) for p in places] == [(10, 55), (11, 55), (12, 55), (12, 55), (16, 120), (17, 120)]
    for doc_id, start, end, _ in places[:4]:
        assert rows[doc_id - 10][1][start:end] == "  ".join(shared)
    assert passages.repeated_passages(documents(spark, [])).count() == 0
    same_ids = documents(spark, [(i % 3, text) for i, text in rows])
    assert {r.doc_id for r in passages.repeated_passages(same_ids).collect()} <= {0, 1, 2}


def test_passages_that_differ_only_around_common_words(spark):
    """Many documents share 47 words; only the line before or after them tells which share 50."""
    rng = random.Random(9)
    common, rows = words(rng, 47), []
    for holder in range(60):
        line = words(rng, 5)
        for _ in range(2):
            whole = line + common if holder % 2 else common + line
            rows.append((len(rows), " ".join(words(rng, 20) + whole + words(rng, 20))))
    rng.shuffle(rows)
    found = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.other_id, r.n_words) for r in found) == [(i, i ^ 1, 52) for i in range(120)]


# --- top k -----------------------------------------------------------------------


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [(int(i), [float(x) for x in rng.normal(0, 0.2, 12)]) for i in rng.permutation(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (None, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    table = table.select("vec_id", top_k.quantised(F.col("embedding"), 64).alias("impacts"), F.lit(1).alias("score"))
    found = top_k.top_inner_products(table, table.where("vec_id % 20 = 0"), 7).collect()
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = []
    for i, q in zip(ids, whole):
        if i % 20 == 0:
            scores = whole @ q
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:7]
            want += [(i, r + 1, ids[j], scores[j]) for r, j in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert top_k.top_inner_products(table.limit(0), table.limit(0)).count() == 0
    assert top_k.top_inner_products(table.where("vec_id = 0"), table.where("vec_id = 0")).count() == 0


# --- quality -----------------------------------------------------------------------


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    good = [" ".join(rng.choice("the cat sat on a mat and saw old birds fly over green hills".split()) for _ in range(60)) for _ in range(200)]
    bad = [" ".join(rng.choice("@@ ## BUY!! $$ now>>> click*** 000 |||".split()) for _ in range(60)) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i, _ in rows if i % 4], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows + [(1000, None), (1001, "")])
    scores = dict(docs.select("doc_id", quality.quality_score(quality.fit_quality(docs, labels))).collect())
    assert all((scores[i] > 0.5) == (i < 200) for i, _ in rows if i % 4 == 0)
    assert scores[1000] == scores[1001] == pytest.approx(0.5)


# --- personal data and secrets: all values are made up for the test ---------------------


def test_personal_data(spark):
    text = "Écrire à jo.b+x@mail.example.org ou +1 (202) 555-0143, carte 4111 1111 1111 1111, 10.0.0.300 et 10.0.0.3."
    rows = [(1, text), (2, "a@b.c%d@e.f"), (3, None), (4, "4111 1111 1111 1112 " + "9" * 30_000), (5, "@" * 50_000)]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in pii.personal_data(docs, pii.fit_judge(docs)).collect()}
    values = {k: [s.value for s in found[1][k]] for k in pii.KINDS}
    assert values == {
        "email": ["jo.b+x@mail.example.org"], "ip": ["10.0.0.3"],
        "card": ["4111 1111 1111 1111"], "phone": ["+1 (202) 555-0143"],
    }
    assert all(text[s.start : s.end] == s.value for k in pii.KINDS for s in found[1][k])
    assert [s.value for s in found[2].email] == ["a@b.c", "%d@e.f"]
    assert not any(found[i][k] for i in (3, 4, 5) for k in pii.KINDS)
    assert pii.personal_data(documents(spark, []), None).count() == 0


def test_looser_personal_data(spark):
    """Held-out numbers and addresses that no strict format covers; part numbers, dates and wrong check digits stay."""
    rng = random.Random(11)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    name = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    forms = [
        lambda: f"reach us at +1 {number()} today", lambda: f"phone {number()} today", lambda: f"write to {name()}@mail.example.org today",
        lambda: f"paid by {rng.choice(['4111111111111111', '5500005555555559', '4111111111111112', '5500005555555551'])} today",
        lambda: f"part {rng.randrange(1000, 9999)}-{rng.randrange(1000, 9999)}-77 in stock", lambda: f"since 2024-0{rng.randrange(1, 9)}-1{rng.randrange(9)} only",
    ]
    learnt = documents(spark, [(i, forms[i % 6]()) for i in range(1200)])
    new = [f"reach us at {number()} today", f"write to {name()} [at] mail.example.org today", "part 4821-9934-77 in stock", "since 2023-04-12 only", "paid by 4012888888881882 today"]
    held_out = documents(spark, [(5000 + i, text) for i, text in enumerate(new)])
    found = pii.personal_data(held_out, pii.fit_judge(learnt)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.added] for r in found] == [["phone"], ["email"], [], [], []]
    assert new[0][found[0].added[0].start : found[0].added[0].end].startswith("(")
    assert not any(r[k] for r in found for k in pii.KINDS)


def test_secrets(spark):
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    plain = "an extraordinarily uncomplicated internationalization of straightforwardness"
    rows = [(i, f'{plain} token = "{key()}" {plain}') for i in range(80)] + [(100 + i, plain) for i in range(80)]
    docs = documents(spark, rows + ODD)
    judge = secrets.fit_filter(secrets.label_by_format(secrets.candidates(docs.where("doc_id % 2 = 0"))))
    found = secrets.find_secrets(docs, judge).collect()
    assert {r.doc_id for r in found} == set(range(80))
    assert all(rows[r.doc_id][1][r.start : r.end] == r.value and len(r.value) == 40 for r in found)
    assert secrets.fit_filter(secrets.label_by_format(secrets.candidates(documents(spark, ODD)))) is None
    assert secrets.find_secrets(documents(spark, []), judge).count() == 0


def test_secrets_of_any_form_behind_their_name(spark):
    """All passwords are made up for the test."""
    rng = random.Random(10)
    plain = "an extraordinarily uncomplicated internationalization of straightforwardness"
    values = ["".join(rng.choice("abcXYZ0123456789&$!.#") for _ in range(rng.randrange(5, 16))) + "x" for _ in range(80)]
    rows = [(i, f'{plain} password = "{v}" {plain}') for i, v in enumerate(values)]
    rows += [(100, f'{plain} password = "Tr0ub4dor&3" {plain}'), (101, f"{plain} passwd: s3cr$t, {plain}"), (102, "password='two words 7'")]
    docs = documents(spark, rows)
    judge = secrets.fit_filter(secrets.label_by_format(secrets.candidates(docs.where("doc_id < 60"))))
    found = {r.doc_id: r for r in secrets.find_secrets(docs, judge).collect()}
    expected = dict(enumerate(values)) | {100: "Tr0ub4dor&3", 101: "s3cr$t", 102: "two words 7"}
    assert {i: r.value for i, r in found.items()} == expected
    texts = dict(rows)
    assert all(texts[i][r.start : r.end] == r.value for i, r in found.items())


def test_secrets_are_told_from_what_stands_for_them(spark):
    """Held-out findings; all keys and passwords are made up for the test."""
    rng = random.Random(12)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    key = lambda n: "".join(rng.choice(signs) for _ in range(n))
    word = lambda: "".join(rng.choice(["ra", "to", "mi", "ne", "lo", "sa"]) for _ in range(rng.randrange(2, 5)))
    forms = [
        lambda: f'api_key = "{key(36)}"', lambda: f"{word()} token: {key(24)}", lambda: f'{{"password": "{key(14)}"}}',
        lambda: f"password: ${{{word().upper()}_PASSWORD}}", lambda: f"secret = example-{word()}-{word()}", lambda: f"token => <{word()}-{word()}>",
        lambda: f"an internationalization of {word()}{word()}{word()}{word()}", lambda: f"see {word()}/{word()}/{word()}/{word()} there",
    ]
    learnt = documents(spark, [(i, forms[i % 8]()) for i in range(1600)])
    judge = secrets.fit_filter(secrets.label_by_format(secrets.candidates(learnt)))
    values = [key(36) for _ in range(40)]
    true = [("Authorization: Bearer {}", '{{"password": "{}"}}', "pwd   => '{}'", "the {} of")[i % 4].format(v) for i, v in enumerate(values)]
    false = ["password: ${DB_PASSWORD}", "secret = example-placeholder-value", "token = <your-token-here>", "straightforwardness"] * 10
    held_out = documents(spark, list(enumerate(true + false)))
    found = {r.doc_id: r.value for r in secrets.find_secrets(held_out, judge).collect()}
    assert found == dict(enumerate(values))


# --- pages --------------------------------------------------------------------------------


def test_judge_pages(spark):
    rows = [
        (1, "http://good.org/a", '<a href="http://friend.net/x">'), (2, "http://friend.net/", None),
        (3, "http://spam.com/bad/1", None), (4, "HTTP://Fan.NET?q", '<a href="http://spam.com/bad/1">'),
        (5, None, ""), (6, "no scheme", ""), (7, "http://a.good.org", ""), (7, "http://a.good.org", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = urls.judge_pages(pages, ["org/"], ["spam.com/bad"]).collect()
    assert len(found) == len(rows)
    by = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by[1] == ("good.org", "/a", "org/", "allow") and by[2] == ("friend.net", "/", None, "allow")
    assert by[3][2:] == ("spam.com/bad", "block") and by[4] == ("fan.net", "", None, "block")
    assert by[5] == by[6] == ("", "", None, "allow") and by[7] == ("a.good.org", "", None, "allow")
    assert urls.judge_pages(pages.limit(0), ["org/"], []).count() == 0


def test_distrust_travels_as_far_as_links_go(spark):
    """A chain of 20 made-up hosts ends at a blocked one; a second chain ends nowhere."""
    def page(i, name, n):
        return (i, f"http://{name}{n}.{name}{n}x/", f'<a href="http://{name}{n + 1}.{name}{n + 1}x/">next</a>')

    rows = [page(n, "bad", n) for n in range(20)] + [page(100 + n, "good", n) for n in range(20)]
    pages = spark.createDataFrame([*rows, (99, "http://bad20.bad20x/", "")], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge_pages(pages, ["good20.good20x/"], ["bad20.bad20x/"]).collect()}
    assert {found[n] for n in range(20)} == {"block"} and {found[100 + n] for n in range(20)} == {"allow"}


def test_quality_without_labels_of_both_classes(spark):
    docs = documents(spark, [(i, f"text number {i} with some words") for i in range(20)] + [(30, None)])
    for labels, score in (([], 1), ([(i, 1) for i in range(9)], 1), ([(i, 0) for i in range(9)], 0)):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.s for r in docs.select(quality.quality_score(model).alias("s")).collect()] == pytest.approx([score] * 21, abs=1e-6)
