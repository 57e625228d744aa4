import random

from pyspark.sql import functions as F

from docketry.llm.line_dedup import distinct_lines, drop_repeated_lines, lines_of

SCHEMA = "doc_id long, text string, name string, place int"


def run(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(docs.repartition(3)).collect()}


def test_one_occurrence_of_each_group_stays(spark):
    """Lines made up for the test: exact copies, copies with other case and signs, and copies with a typing error."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 10))) for _ in range(5000)]
    bases = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    texts, wanted = [], []
    for k in range(40):
        texts.append(f"Title {k}\n{bases[k]}\nshort line")
        wanted.append((texts[-1], 0))
    for k in range(40):
        own = " ".join(rng.choices(words, k=30))
        copy = {0: bases[k], 1: bases[k].upper().replace(" ", ", "), 2: bases[k].replace("a", "a", 1)[:-1]}[k % 3]
        texts.append(f"{copy}\n{own}\n\nshort line")
        wanted.append((f"{own}\n\nshort line", 1))
    got = run(spark, texts)
    assert sum(got[k] == w for k, w in enumerate(wanted)) >= 78
    assert all(got[k] == w for k, w in enumerate(wanted) if k < 40 or k % 3 != 0 or got[k][1])


def test_large_group_of_near_copies_keeps_one(spark):
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(80)]
    texts = []
    for k in range(300):
        line = list(base)
        line[rng.randrange(80)] = f"changed{k}"
        texts.append(" ".join(line))
    got = run(spark, texts)
    assert got[0][1] == 0 and sum(dropped for _, dropped in got.values()) >= 295


def test_odd_rows(spark):
    assert run(spark, []) == {}
    long_line = " ".join(f"w{k}" for k in range(40000))
    texts = [None, "", "\n\n", "a b c d e f", "A b, c d e f!", long_line, long_line, "one two", "one two"]
    got = run(spark, texts)
    assert [got[k][1] for k in range(len(texts))] == [0, 0, 0, 0, 1, 0, 1, 0, 0]
    assert got[0][0] is None and got[4][0] == "" and got[5][0] == long_line
    same = spark.createDataFrame([(None, "a b c d e f", None, None)] * 2 + [(1, "a b c d e f", None, 2)], SCHEMA)
    assert sorted(r.dropped_lines for r in drop_repeated_lines(same).collect()) == [0, 0, 1]


def test_lines_that_share_a_passage_with_many_others(spark):
    """Made-up words: a common passage after different beginnings, of which one comes twice with a changed word."""
    word = random.Random(5)
    passage = " ".join(f"passage{k}" for k in range(30))
    starts = [[f"start{word.randrange(10 ** 6)}" for _ in range(20)] for _ in range(40)]
    changed = [*starts[7][:4], "another", *starts[7][5:]]
    lines = [" ".join([*start, passage]) for start in [["only"], ["only"], *starts, changed]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    dropped = {r.doc_id for r in drop_repeated_lines(docs).where("dropped_lines > 0").collect()}
    assert dropped == {1, len(lines) - 1}


def test_lines_with_several_changed_words_are_found(spark):
    """Made-up lines of several lengths, each with a copy in which up to one word in five is changed."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 10))) for _ in range(3000)]
    lines, copies = [], []
    for size in (5, 7, 25, 60, 150):
        for changes in (size // 10, size // 5):
            for _ in range(20):
                line = rng.choices(words, k=size)
                lines.append(" ".join(line))
                for k in rng.sample(range(size), max(1, changes)):
                    line[k] = f"changed{rng.randrange(10 ** 6)}"
                copies.append(" ".join(line))
    got = run(spark, lines + copies)
    assert [got[k][1] for k in range(len(got))] == [0] * len(lines) + [1] * len(copies)


def edits(a, b):
    """Words to change, add or leave out to turn one list of words into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up lines of few different words, many of them repeated, with up to three words changed, added or left out."""
    rng = random.Random(12)
    words = [f"word{k}" for k in range(40)]
    lines = [rng.choices(words[:rng.choice((3, 40))], k=rng.randrange(5, 25)) for _ in range(60)]
    for line in lines[:60]:
        for _ in range(2):
            copy = list(line)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
            lines.append(copy)
    lines = [line for line in lines if len(line) >= 5]
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and edits(a, b) <= max(len(a), len(b)) // 5:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = run(spark, [" ".join(line) for line in lines])
    assert [got[k][1] for k in range(len(lines))] == [int(g != k) for k, g in enumerate(group)]


def test_few_lines_are_compared_by_one_key_though_many_share_each_word(spark):
    """Made-up lines of 30 out of 400 words, so that every word is in about 150 of 2,000 lines."""
    rng = random.Random(3)
    lines = [" ".join(f"word{k}" for k in rng.sample(range(400), 30)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    keys = distinct_lines(lines_of(docs, "doc_id", "text")).select(F.explode("rare").alias("key"))
    assert keys.groupBy("key").count().agg(F.max("count")).first()[0] < 15
