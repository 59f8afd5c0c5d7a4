"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from hoptime.llm.near_duplicates import near_duplicates


def test_groups_equal_those_of_all_similar_pairs(spark):
    """Texts are made up: 12 originals, each with copies in which some words are changed."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("the and ing tion er re an on th in st ed".split(), k=3))
    texts = []
    for _ in range(12):
        original = [word() for _ in range(200)]
        for changed in (0, 0, 1, 1, 2, 3, 12, 40):
            copy = list(original)
            for place in pick.sample(range(200), changed):
                copy[place] = word()
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = near_duplicates(df).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(group)) and len(set(group)) < 60
    assert all(r["copies"] == texts.count(texts[r["doc_id"]]) for r in found)
