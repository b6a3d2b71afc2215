"""Source targets against a plain filling loop, and what a mix takes."""

import pytest

from costlens.llm.mixing import mix_sources, mixing_plan, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the whole size by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        left, open_ = total - sum(full.values()), [s for s in names if s not in full]
        shares = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if shares[s] > most * sizes[s]]
        if not over:
            return full | shares
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 10, None: 5}, {"only": 7}, {None: 3, "z": 900, "B": 20, "é": 60, "a": 0},
    {"a": 0, "b": 10}, {"a": 10, "b": 10, "c": 10, "d": 10, "e": 5000},
])
def test_targets_share_the_whole_size(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_a_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(n, "w " * (1 + n % 9), "abc"[n % 10 % 3] if n % 7 else None, 1.5) for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    plan = mixing_plan(docs).collect()
    taken, target = {}, {}
    for r in plan:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert taken == pytest.approx(target, rel=0.1)
    mixed = mix_sources(docs.repartition(7))
    assert mixed.columns == docs.columns and mixed.where("size != 1.5").count() == 0
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r["doc_id"]: r["copies"] for r in plan if r["copies"]}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "one two", None), (3, "x y z", "b"), (3, "x y z", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {(r["doc_id"], r["source"]): (r["size"], r["source_size"]) for r in mixing_plan(docs).collect()}
    assert plan == {(1, "a"): (0, 0), (2, "a"): (0, 0), (None, None): (2, 2), (3, "b"): (3, 6)}
    assert mix_sources(docs.limit(0)).collect() == []


def test_columns_called_like_the_plan_s_own_are_kept(spark):
    names = ["size", "source_size", "target", "copies", "of_source", "source_rate", "rate", "copy", "weight"]
    docs = spark.createDataFrame([(1, "a b", "s", *names)], ["doc_id", "text", "source", *names])
    assert [tuple(r) for r in mix_sources(docs).collect()] == [(1, "a b", "s", *names)]
