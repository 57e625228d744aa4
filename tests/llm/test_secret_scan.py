import random

from docketry.llm.secret_scan import mask_secrets, scan_secrets

SCHEMA = "doc_id long, text string, value string, score int"


def made_up_docs():
    """Credentials and harmless numbers, all made up for the test."""
    rng = random.Random(2)
    prose = "the order of things that matter when people write long letters about the weather ".split()
    rows, secret = [], {}
    for k in range(400):
        text = " ".join(rng.choices(prose, k=30))
        kind = k % 5
        if kind == 0:
            value = "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
            text += f" {value} and more {value}"
        elif kind == 1:
            value = "".join(rng.choices("0123456789abcdef", k=40))
            text += f' token = "{value}" and more'
        elif kind == 2:
            value = "".join(rng.choices("0123456789", k=16))
            text += f" card {value} and more"
        elif kind == 3:
            value = f"weather-{rng.randrange(1000)}-letters"
            text += f" see {value} and more"
        else:
            value = None
        rows.append((k, text, "x", 1))
        secret[k] = (value, kind < 2)
    return rows, secret


def test_credentials_are_found_and_masked_and_numbers_stay(spark):
    rows, secret = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    findings = scan_secrets(docs)
    texts = dict((r[0], r[1]) for r in rows)
    for r in findings.collect():
        assert (r.value, r.is_secret) == secret[r.id]
        assert texts[r.id][r.start - 1:r.start - 1 + r.length] == r.value
    for r in mask_secrets(docs, findings).collect():
        value, is_secret = secret[r.doc_id]
        assert r.text == (texts[r.doc_id].replace(value, "[SECRET]") if is_secret else texts[r.doc_id])
        assert r.value == "x"


def test_passwords_of_any_characters_and_repeated_values(spark):
    """Credentials made up for the test: without digits, with punctuation, and first seen in a plain list."""
    rows, _ = made_up_docs()
    issued, listed = "AKIA" + "QWERTZUIOPASDFGH", "Zk4vTq9xLw2m"
    odd = {1000: ('db_password = "P@ss!w0rd#"', "P@ss!w0rd#"), 1001: ("password: Xq!vRt#zKp", "Xq!vRt#zKp"), 1002: (f"see {issued} there", issued),
           1003: (f"parts {listed} and more of the letters about the weather, then password = {listed}", listed)}
    docs = spark.createDataFrame([*rows, *[(k, text, "x", 1) for k, (text, _) in odd.items()]], SCHEMA)
    findings = scan_secrets(docs)
    assert {(r.id, r.value) for r in findings.where("is_secret AND id >= 1000").collect()} == {(k, value) for k, (_, value) in odd.items()}
    masked = {r.doc_id: r.text for r in mask_secrets(docs, findings).where("doc_id >= 1000").collect()}
    assert masked == {k: text.replace(value, "[SECRET]") for k, (text, value) in odd.items()}


def test_ordinary_words_that_look_like_credential_names_stay(spark):
    """Made-up lines: what is assigned to a word that only contains a credential word is no credential."""
    rows, secret = made_up_docs()
    plain = ["Turkey: Istanbul2024", "author: Smith2019a", "keyboard: K380s-black", "monkey = banana-2024-x", "compass: north-12-east", "Hockey: Team2000b"]
    found = {"apiKey: Zk4vTq9xLw2m": "Zk4vTq9xLw2m", "DB_PASS = 'xw81-kk20-pq'": "xw81-kk20-pq", "auth_token => 99aZtq17xx": "99aZtq17xx"}
    texts = [*plain, *found]
    docs = spark.createDataFrame([*rows, *[(1000 + k, f"the weather and {t}", "x", 1) for k, t in enumerate(texts)]], SCHEMA)
    secrets = {(r.id, r.value) for r in scan_secrets(docs).where("is_secret").collect()}
    assert {s for s in secrets if s[0] >= 1000} == {(1000 + texts.index(t), value) for t, value in found.items()}
    assert len(secrets) == len(found) + sum(is_secret for _, is_secret in secret.values())


def test_given_labels_decide(spark):
    rows, _ = made_up_docs()
    labelled = spark.createDataFrame([("A1" * 10, "key ", k, float(k % 2)) for k in range(4)], "value string, before string, document long, label double")
    assert scan_secrets(spark.createDataFrame(rows, SCHEMA), labelled.where("label = 0")).where("is_secret").count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", None, None), (None, "id 12345678 " * 5000, None, None)], SCHEMA)
    assert [r.is_secret for r in scan_secrets(docs).collect()] == [False]
    assert scan_secrets(docs.limit(0)).count() == 0
    assert mask_secrets(docs, scan_secrets(docs)).count() == 3
