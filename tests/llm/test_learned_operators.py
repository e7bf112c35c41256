"""Classifiers and passage search over rows that the tests make up."""

import random
from itertools import combinations

from dealvault.llm import language_id, ordinal_quality, spaced_seeds

from .texts import SCHEMA, documents, sentence

# Made-up word stocks that stand for three grades of text and two languages.
GRADES = [["zorg", "blat"], ["meh", "spam"], ["clear", "sound"]]


def _graded(seed, n):
    rng = random.Random(seed)
    return [(i, sentence(rng, rng.randrange(20, 200)) + " " + " ".join(rng.choices(GRADES[i % 3], k=2)), i % 3) for i in range(n)]


def test_ordinal_grades_on_held_out_rows(spark):
    fit_on = spark.createDataFrame(_graded(1, 900), "doc_id long, text string, grade int")
    model = ordinal_quality.fit_ratings(fit_on.drop("grade"), fit_on.select("doc_id", "grade"))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    test = spark.createDataFrame(_graded(2, 300), "doc_id long, text string, grade int")
    out = ordinal_quality.grade_documents(test, model, least_tail=0.5).collect()
    assert sum(round(r.expected_grade) == r.grade for r in out) > 285
    assert sum(r.kept == (r.grade == 2) for r in out) > 290


def test_ordinal_grades_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, grade int")
    out = ordinal_quality.grade_documents(docs, ordinal_quality.fit_ratings(docs, none))
    assert out.columns == ["doc_id", "text", "expected_grade", "top_probability", "kept"]
    assert out.where("kept").count() == docs.count()


def _speech(seed, n):
    rng = random.Random(seed)
    stock = {"aa": ["kala", "maja", "talu", "puu"], "bb": ["strom", "grund", "wert", "schn"], "cc": ["ñoqui", "lluvia", "queso", "año"]}
    return [(i, " ".join(rng.choices(stock[lang], k=rng.randrange(3, 60))), lang) for i in range(n) for lang in stock]


def test_languages_on_held_out_rows(spark):
    schema = "doc_id long, text string, lang string"
    known = spark.createDataFrame([*_speech(1, 60), (900, None, "aa"), (901, "kala", None)], schema)
    prototypes = language_id.learn_prototypes(known)
    assert set(prototypes) == {"aa", "bb", "cc"}
    out = language_id.identify(spark.createDataFrame(_speech(2, 40), schema), prototypes).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in out)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", None), (4, "É", None), (5, "漢字かな交じり文" * 50, None)], schema)
    found = {r.doc_id: r for r in language_id.identify(odd, prototypes).collect()}
    assert [found[i].lang_pred == "und" for i in (1, 2, 3, 4, 5)] == [True, True, True, False, False]
    assert {r.lang_pred for r in language_id.identify(odd, {}).collect()} == {"und"}


def test_partial_quotations_of_the_benchmark(spark):
    rng = random.Random(6)
    items = [(1, sentence(rng, 59)), (2, sentence(rng, 200)), (3, sentence(rng, 40))]
    words = {i: text.split(" ") for i, text in items}
    quotes = [(1, words[1][:47]), (2, words[2][44:84]), (3, words[3][20:]), (4, words[3][:12])]
    docs = spark.createDataFrame([(i, f"{sentence(rng, 30)} {' '.join(quote)} {sentence(rng, 30)}", None) for i, quote in quotes], SCHEMA)
    found = spaced_seeds.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_every_near_stretch_shares_a_seed():
    least = -(-spaced_seeds.STRETCH * 8 // 10)
    for changed in combinations(range(spaced_seeds.STRETCH), spaced_seeds.STRETCH - least):
        assert any(not {at + k for k in mask} & set(changed) for mask in spaced_seeds.MASKS for at in range(spaced_seeds.STRETCH - spaced_seeds.SPAN + 1)), changed


def test_benchmark_passages_with_changed_words(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, sentence(rng, rng.choice([9, 20, 60, 200]))) for i in range(30)] + [(30, None), (31, "too short")]
    rows, expected = documents(), set()
    for i, text in items[:30]:
        words = text.split(" ")
        for k in range(len(words) // 6):
            words[6 * k + rng.randrange(6)] = f"other{k}"
        rows.append((1000 + i, f"{sentence(rng, 30)}\n{' '.join(words).title()}, {sentence(rng, 5)}", None))
        rows.append((2000 + i, " ".join(text.split(" ")[::2]), None))
        expected.add((1000 + i, i))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in spaced_seeds.benchmark_passages(docs, benchmark).collect()}
    assert found == expected
    monkeypatch.setattr(spaced_seeds, "BROADCAST_TOKENS", 0)
    assert {(r.doc_id, r.item_id) for r in spaced_seeds.benchmark_passages(docs, benchmark).collect()} == expected
    clean = spaced_seeds.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - len(expected)
    assert spaced_seeds.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_match_only_whole_documents(spark):
    # Made-up items and texts.
    docs = spark.createDataFrame([(1, "Is it so?"), (2, "is it so, or is it not"), (3, ""), (4, "w " * 3000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "is it so"), (8, ""), (9, None), (10, "w " * 70)], "item_id long, text string")
    found = spaced_seeds.benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(1, 7, 1.0), (4, 10, 1.0)]
