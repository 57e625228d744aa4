import random
import re

from docketry.llm.shingle_join import keep_one_of_each_component, shingle_components


def brute_force(rows, words=4, percent=85):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts():
    """Texts made up for the test: chains of near copies, exact copies, short and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [None, "", "  \n ", "one", "ONE", "one two", "One\ttwo ", "é É", "x " * 3000, "É é", "y" * 50000]
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 9, 12, 40, 150, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            if rng.random() < 0.7:
                base = list(base)
            changed = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + 1)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            if rng.random() < 0.4:
                base = changed
            texts.append(rng.choice([" ", "\n"]).join(changed))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, name string, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(docs.repartition(3)).collect()}
    assert got == brute_force(rows)
    assert len({c for _, c in got.values()}) < len(rows) - 50


def test_copies_with_appended_text_join_their_groups(spark):
    """Texts made up for the test: each with a copy that goes on for longer and a copy with changed words."""
    rng = random.Random(3)
    texts = []
    for group in range(150):
        size = rng.randrange(80, 300)
        base = [f"w{group}-{rng.randrange(2000)}" for _ in range(size)]
        changed = list(base)
        for k in rng.sample(range(size), 1 + size // 150):
            changed[k] = f"c{k}"
        longer = base + [f"a{group}-{k}" for k in range(int(size * rng.uniform(0.10, 0.15)))]
        texts += [" ".join(x) for x in (base, changed, longer)]
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = brute_force(rows)
    assert {i: (got[i], wanted[i]) for i in wanted if got[i] != wanted[i]} == {}


def test_links_between_members_without_their_leader(spark, monkeypatch):
    monkeypatch.setattr("docketry.llm.shingle_join.BLOCK_SETS", 7)
    rng = random.Random(1)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):
        changed = list(base)
        for k in rng.sample(range(120), rng.randrange(5)):
            changed[k] = f"c{i}-{k}"
        rows.append((i, " ".join(changed)))
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_repeated_or_null_ids(spark):
    schema = "doc_id long, text string"
    assert shingle_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(4, "a b c d e"), (4, "a b c d e"), (None, "a b c d e"), (3, None), (None, None)]
    got = sorted(map(str, shingle_components(spark.createDataFrame(rows, schema)).collect()))
    assert got == sorted(f"Row(doc_id={i}, n_shingles={n}, component_id={c})"
                         for i, n, c in [(4, 2, 4), (4, 2, 4), (None, 2, 4), (3, 0, 3), (None, 0, None)])


def test_one_document_of_each_component_stays(spark):
    """Texts made up for the test, among them copies with a fifth of text appended."""
    rows = made_up_texts()
    for k in range(20):
        base = [f"t{k}-{n}" for n in range(100)]
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(base + [f"more{k}-{n}" for n in range(20)]))]
    kept = keep_one_of_each_component(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, (_, top) in sorted(brute_force(rows, 5, 80).items()) if i == top]
