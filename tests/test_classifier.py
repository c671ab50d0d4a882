"""Seniority classifier: learns a real signal and predicts every unlabeled posting."""

import random

from pyspark.sql import functions as F

from camadas.plans import classify


def _made_up_postings(spark, n=600):
    # Made-up postings for the test: the title word and company carry the level.
    rng = random.Random(11)
    words = {"junior": "Júnior", "pleno": "Pleno", "senior": "Sênior", "estagio": "Estagiário", "trainee": "Trainee"}
    rows = []
    for i in range(1, n + 1):
        level = rng.choice(classify.LEVELS)
        noisy = rng.random() < 0.2
        title = f"Analista {words[rng.choice(classify.LEVELS)] if noisy else words[level]}"
        rows.append((i, title, f"Empresa {level} {rng.randrange(3)}", rng.choice(["TI", "RH"]), "Remoto", rng.randrange(1, 4), level))
    schema = "id bigint, nome_da_vaga string, nome_da_empresa string, area_de_atuacao string, formato_disponibilidade string, quantidade_vagas bigint, label string"
    return spark.createDataFrame(rows, schema)


def test_held_out_accuracy_beats_majority(spark):
    postings = _made_up_postings(spark)
    held = F.col("id") % 5 == 0
    model = classify.train(postings.where(~held))
    test = postings.where(held)
    rows = classify.predict(model, test.drop("label")).join(test.select("id", "label"), "id").collect()
    accuracy = sum(r.predicted == r.label for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r.label] = counts.get(r.label, 0) + 1
    assert accuracy >= max(counts.values()) / len(rows)
    assert accuracy >= 0.7
    assert all(r.predicted in classify.LEVELS and 0.0 <= r.score <= 1.0 for r in rows)


def test_predicts_every_posting_it_did_not_learn_from(spark, sf001):
    out = classify.seniority_classifier(spark, sf001)
    others = classify.labeled_postings(spark, sf001).where(F.col("label").isNull() | (F.col("id") % 5 == 0))
    assert sorted(r.id for r in out.collect()) == sorted(r.id for r in others.collect())
