"""Removal of repeated word windows against a scan of every window in order."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from hoptime.llm import queries
from hoptime.llm.repeated_words import cut_repeated_words

WORDS = "the and ing tion er re an on th in st ed é 日本 x".split()


def prose(seed: int, n: int, words=None) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(words or WORDS, k=pick.randint(1, 4))) for _ in range(n)]


BASE = prose(1, 300)
TEXTS = [
    (1, " ".join(BASE)), (2, " ".join(BASE)), (3, "\n ".join(BASE[:150] + ["changed"] + BASE[151:])),
    (4, " ".join(prose(2, 40) + BASE[30:49] + prose(3, 40))), (5, "\t" + " ".join(prose(2, 40)[5:] + BASE[30:50]) + " "),
    (6, None), (7, ""), (8, " \n"), (9, "a " * 300), (10, "b a " * 30), (11, " ".join(prose(4, 50) * 3)),
    (12, " ".join(prose(5, 4000))), (0, " ".join(prose(5, 4000)[1000:1400])), (13, " ".join(BASE[280:] + BASE[:20])),
    *((20 + i, " ".join(BASE[100:130])) for i in range(30)),
    *((60 + i, " ".join(prose(6, 60, ["x", "y"]))) for i in range(3)), (70, " ".join(prose(7, 3000, ["x"]))),
]


def by_scanning(texts: list[tuple], words: int) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(found) - words + 1):
            window = tuple(found[i:i + words])
            if window in seen:
                gone.update(range(i, i + words))
            seen.add(window)
        out.append((str(doc_id), len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("words", [20, 13, 7])
def test_words_equal_a_scan_of_all_windows(spark, words):
    """Also with other columns named like those of the result."""
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, row int, kept string")
    got = sorted((str(a), *b) for a, *b in cut_repeated_words(df.repartition(5), words=words).collect())
    assert got == by_scanning(TEXTS, words)


def test_missing_and_repeated_ids_come_in_turn(spark):
    text = " ".join(BASE[:40])
    df = spark.createDataFrame([(None, text), (5, text), (5, text), (5, None)], "doc_id long, text string")
    got = sorted((str(r[0]), r["n_words"], r["n_removed"]) for r in cut_repeated_words(df).collect())
    assert got == [("5", 0, 0), ("5", 40, 0), ("5", 40, 40), ("None", 40, 40)]
    assert cut_repeated_words(df.where("1 = 0")).collect() == []


def test_stored_documents_carry_checksums(spark, tmp_path):
    spark.createDataFrame(TEXTS, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((str(a), *b) for a, *b in queries.documents_without_repeated_words(spark, str(tmp_path)).collect())
    assert got == [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in by_scanning(TEXTS, 20)]
