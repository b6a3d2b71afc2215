"""Benchmark items found in documents, as they are and with new values. All questions are made up for the tests."""

from costlens.llm.decontamination import contaminated, drop_contaminated

QUESTION = (
    "a farmer called Maria sells 12 baskets of ripe pears at the market and then Maria gives 12 more to her cousin "
    "before walking 5 km home along the old canal with an empty cart"
)
RENEWED = QUESTION.replace("Maria", "Pavel").replace("12", "31").replace("5 km", "8 miles")
MIXED_UP = QUESTION.replace("called Maria", "called Pavel").replace("Maria gives 12", "Olga gives 77")
FILLER = " ".join(f"filler{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(120))


def frames(spark):
    rows = [
        (1, f"{FILLER} {QUESTION} {FILLER}"), (2, f"{FILLER} {RENEWED}"), (3, FILLER), (4, None), (5, ""), (6, "a farmer called Maria sells"),
        (7, QUESTION), (7, QUESTION), (None, FILLER),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, window string")
    items = [(10, QUESTION), (10, QUESTION), (11, None), (12, "too short"), (None, FILLER)]
    return docs, spark.createDataFrame([(*r, "y") for r in items], "item_id long, text string, doc_id string").drop("doc_id")


def test_items_are_found_with_old_and_new_values(spark):
    docs, benchmark = frames(spark)
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()) == [(1, 10), (2, 10), (7, 10)]


def test_items_are_found_in_capitals_and_in_small_letters(spark):
    _, benchmark = frames(spark)
    rows = [(1, QUESTION.upper()), (2, f"{FILLER} {QUESTION.upper()} {FILLER}"), (3, QUESTION.lower()), (4, FILLER.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()) == [(1, 10), (2, 10), (3, 10)]


def test_values_must_be_replaced_alike_throughout(spark):
    _, benchmark = frames(spark)
    docs = spark.createDataFrame([(1, RENEWED), (2, MIXED_UP)], "doc_id long, text string")
    found = {r["doc_id"]: r["found_windows"] for r in contaminated(docs, benchmark, 0.1).collect()}
    assert found[2] < found[1]


def test_an_item_is_found_beside_its_variants(spark):
    _, benchmark = frames(spark)
    variant = QUESTION.replace("Maria", "Anna").replace("12", "31").replace("5 km", "3 miles")
    docs = spark.createDataFrame([(1, f"{QUESTION} {variant}"), (2, f"{FILLER} {variant} {FILLER} {QUESTION} {RENEWED}")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()) == [(1, 10), (2, 10)]


def test_new_values_may_have_more_parts(spark):
    _, benchmark = frames(spark)
    texts = [
        QUESTION.replace("12", "1,250"), QUESTION.replace("12", "2.5"), QUESTION.replace("Maria", "Anna Maria"),
        QUESTION.replace("12", "1,250").replace("Maria", "Anna Maria").replace("5 km", "1 mile"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in contaminated(docs, benchmark).collect()) == [0, 1, 2, 3]


def test_filter_keeps_clean_rows_whole(spark):
    docs, benchmark = frames(spark)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 4, 5, 6]
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_filter_checks_rows_without_an_id(spark):
    _, benchmark = frames(spark)
    docs = spark.createDataFrame([(None, QUESTION), (None, FILLER)], "doc_id long, text string")
    assert [r["text"] for r in drop_contaminated(docs, benchmark).collect()] == [FILLER]
