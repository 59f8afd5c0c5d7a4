"""Verdicts of the corpus pipeline on rows whose ids are missing or shared."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int) -> str:
    """Made-up text of 300 words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("the and ing tion er re an on th in st ed".split(), k=pick.randint(1, 4)))
                    for _ in range(300))


def stage(spark, run, rows) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    out = run(spark, docs.repartition(3), "")
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=repr)


def test_quality_rejects_rows_not_ids(spark):
    good = [(i, prose(i)) for i in range(30)] + [(None, prose(40))]
    bad = [(3, "too short"), (None, "too short as well")]
    assert stage(spark, corpus_pipeline.drop_low_quality, good + bad) == sorted(good, key=repr)


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (None, prose(2)), (2, prose(2)), (None, prose(3))]
    assert stage(spark, corpus_pipeline.drop_near_duplicates, rows) == sorted([rows[0], rows[4], rows[5]], key=repr)


def test_passages_are_cut_from_rows_that_share_an_id(spark):
    passage = prose(1)[:400]
    for doc_id in (7, None):
        out = stage(spark, corpus_pipeline.cut_repeats, [(doc_id, passage + "#" + prose(2)), (doc_id, passage + "%" + prose(3))])
        assert sum(passage in text for _, text in out) == 1
