from pyspark.sql import functions as F

from docketry.llm.quality import fit_rules, keep_good_documents, score_documents, score_texts


def test_accuracy_on_documents_that_taught_nothing(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = score_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    right = held["predicted"] == held["quality"]
    print("accuracy", right.mean(), "of good", right[held["quality"] == 1].mean(), "of bad", right[held["quality"] == 0].mean())
    assert right[held["quality"] == 1].mean() >= 0.98
    assert right[held["quality"] == 0].mean() >= 0.9


def test_odd_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, score string, statistics int"
    texts = [None, "", " ", "A good text.", "bad " * 30000, "é"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "none", None, None)], schema)
    labels = spark.createDataFrame([(k, k % 2) for k in range(6)] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit_rules(docs, labels)
    rows = score_texts(docs, model, score_column="points").collect()
    assert len(rows) == 7 and all(0 <= r.points <= 1 for r in rows)
    assert rows[0].points == rows[1].points
    same = fit_rules(docs, labels.where("quality = 1"))
    assert same.rules == [] and score_texts(docs, same, score_column="points").where("points > 0.5").count() == 7
    nothing = fit_rules(docs.limit(0), labels)
    assert score_texts(docs, nothing, score_column="points").agg(F.min("points")).first()[0] == 0.5


def test_kept_documents_keep_their_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = keep_good_documents(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
