import random
import re
from collections import Counter, defaultdict

from docketry.llm import source_audit
from docketry.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, least=3, top=200):
    """The audit by plain loops over all terms of all pairs; rows are (lang, source, text)."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        groups = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(counter, kept=kept):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))

        def add(source, part, found, limit, lang=lang):
            ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
            out.update((lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1))

        for s in groups:
            add(s, "pair", [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in groups if o != s], None)
            add(s, "term", [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if groups[s][t] and p[s][t] > q[t]], top)
    return out


def audited(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, count int")
    got = [tuple(r) for r in audit_sources(docs, top_terms=5).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_plain_loops_over_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "SEGMENT_TERMS", 7)
    rng = random.Random(4)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)] + ["Éa", "éa", "ÉA", "漢字", "🙂", "a b", "İx"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "", None]),
             rng.choice([" ", "-", "7", "\x00", "_"]).join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(40))))
            for _ in range(300)]
    # A source without any text, a language without kept terms, a very long text, repeated rows.
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "a", "one"), ("xx", "b", "two"), ("yy", "alone", "x x x")]
    rows += [("en", "long", "The the " * 50_000)] + [("de", "b", "same Row")] * 40
    assert audited(spark, rows) == by_hand(rows, top=5)


def test_empty_table(spark):
    assert audited(spark, []) == set()


def test_documents_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text")
    want = by_hand([tuple(r) for r in docs.collect()])
    got = [tuple(r) for r in source_audit.audit_documents(spark, small_dir).collect()]
    assert len(got) == len(want) and set(got) == want
