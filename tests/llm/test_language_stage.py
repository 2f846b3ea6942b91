"""What the language stage of the pipeline keeps. All texts are made up."""

import random

from corpus_pipeline import identify_language

COMMON = {"en": "the of and to in that was with his for on are they", "fr": "le la les des une dans que pour est avec sur par"}


def _text(rng, language, words):
    return " ".join(rng.choices(COMMON[language].split(), k=words))


def test_no_labels_keep_all_documents(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert identify_language(spark, docs, "").count() == 3


def test_short_clean_texts_stay_and_random_scripts_go(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 40), lang) for i, lang in enumerate(["en", "fr"] * 50)]
    rows += [(1000 + i, _text(rng, "en", 2), None) for i in range(20)]
    for i in range(60):
        letters = [chr(c) for c in (range(0x4E00, 0x5E00) if i % 2 else range(0x430, 0x450))]
        rows.append((2000 + i, " ".join("".join(rng.choices(letters, k=6)) for _ in range(rng.choice([5, 50, 300]))), None))
    kept = {r.doc_id for r in identify_language(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "").collect()}
    assert kept == {r[0] for r in rows if r[0] < 2000}
