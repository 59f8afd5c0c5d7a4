"""Each operator on small made-up tables, against brute force or an exact round trip."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoptime.llm import (blocks, language_model, near_duplicates, packing, quality, repeated_passages, search, sharding,
                         token_files, toxicity, transducer)
from hoptime.llm.repair import compress, decode_range, expand
from hoptime.llm.suffix_array import suffix_array
from hoptime.llm.tokens import tokenizer_file
from hoptime.session import new_run_dir

SYLLABLES = "the and ing tion er re an on th in st ed".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


BASE = prose(1, 200)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace(BASE.split()[100], "changed", 1)), (4, prose(2, 150)),
    (5, prose(3, 80) + "\n" + " ".join(BASE.split()[20:90])), (6, None), (7, ""), (8, "x"), (9, "é" * 3000),
    (10, "a" * 5000), (11, "Don't   STOP <|endoftext|> ΑΣ 日本 😀\n"), (None, prose(4, 60)), (12, prose(5, 3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and extra columns named like columns of the results."""
    rows = [(i, t, "en" if i != 4 else None, 0, "kept") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, shard string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("1 = 0").checkpoint()


def text(doc_id) -> str:
    return dict(TEXTS)[doc_id] or ""


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return {n: Tokenizer.from_file(tokenizer_file(n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def ids_of(tokenizer, doc_id) -> list[int]:
    return tokenizer.encode(text(doc_id), add_special_tokens=False).ids


def test_packing_covers_every_id_once_within_limits(docs, nothing, library):
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    run = lambda df: packing.pack_examples(df, tokenizer_file("byte_bpe_50k.json"), end_id=1, limits=limits,
                                           prompt_col="lang").collect()
    pieces = run(docs)
    for doc_id, _ in TEXTS:
        mine = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        found = np.frombuffer(b"".join(p["token_ids"] for p in mine), "<u4").tolist()
        prompt = [] if doc_id == 4 else library["byte_bpe_50k.json"].encode("en").ids
        assert found == prompt + ids_of(library["byte_bpe_50k.json"], doc_id) + [1]
        assert sum(p["loss_tokens"] for p in mine) == len(found) - len(prompt)
    for sequence in {p["sequence_id"] for p in pieces}:
        mine = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in mine] == np.cumsum([0, *(p["length"] for p in mine)])[:-1].tolist()
        assert sum(p["length"] for p in mine) <= 256 and len(mine) <= 3 and sum(p["loss_tokens"] for p in mine) <= 200
    assert run(nothing) == []


def test_shards_are_balanced_and_gapless(spark, nothing):
    rows = [(i, "same text" if i % 3 == 0 else prose(i, 5)) for i in range(3000)] + [(None, None)]
    out = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert len(out) == len(rows)
    total = sum(r["size"] for r in out)
    for shard in range(7):
        mine = [r for r in out if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 7) < 0.02 * total / 7
    assert all(r["text_crc32"] == zlib.crc32((r["text"] or "").encode()) for r in out)
    assert sharding.shard_by_bytes(nothing, 7).collect() == []


def test_shards_come_together_whatever_columns_are_called(spark):
    names = "key range slice first_slot row id rows".split()
    table = spark.range(2000).selectExpr("id doc_id", "repeat(cast(id as string), 9) text", "'old' shard",
                                         *(f"id + {i} as `{n}`" for i, n in enumerate(names)), "id as `a.b`")
    out = sharding.shard_by_bytes(table, 5)
    for r in out.collect():
        assert [r[n] - i for i, n in enumerate(names)] == [r["doc_id"]] * len(names) and r["a.b"] == r["doc_id"]
    assert out.select("shard", F.spark_partition_id()).distinct().count() == 5


def test_quality_counts_and_verdicts(spark, nothing):
    rows = [(i, prose(i, 300), "en") for i in range(30)]
    rows += [(100, " ".join(w + "%%%" for w in prose(100, 300).split()), "en"), (101, "one two three " * 100, "en"),
             (102, None, None), (103, "a b c\na b c\n\nd #$", "xx"), (104, prose(5, 300), None)]
    out = {r["doc_id"]: r for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(out[i]["kept"] for i in [*range(30), 104])
    assert not out[100]["base_failed"] and not out[100]["kept"]
    assert out[101]["base_failed"] and out[101]["n_repeat_words"] == 300
    assert [out[103][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [8, 9, 2, 1, 6]
    assert out[102]["n_words"] == 0 and not out[102]["kept"]
    assert quality.judge_quality(nothing).collect() == []


def test_quality_rejects_clean_text_without_common_words(spark):
    """Made-up sentences: a keyword list with ordinary letters and marks is no prose of its language."""
    def sentences(seed: int, share: float, common: str) -> str:
        pick = random.Random(seed)
        words = [pick.choice(common.split()) if pick.random() < share else
                 "".join(pick.choices("bcdfglmnprstv", k=3)) + pick.choice("aeiou") + "ra" for _ in range(400)]
        return " ".join(" ".join(words[i:i + 10]).capitalize() + "." for i in range(0, 400, 10))

    rows = [(100 * n + i, sentences(100 * n + i, 0.0 if i >= 40 else 0.3, common), lang)
            for n, (lang, common) in enumerate(quality.COMMON_WORDS.items()) for i in range(44)]
    out = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in out if not r["kept"]} == {i for i, _, _ in rows if i % 100 >= 40}
    assert not any(r["base_failed"] for r in out)
    nicht = quality.VOCABULARY.index(b"nicht")
    assert quality.measure("Das ist nicht gut")[-1][nicht] == 0.25


def test_toxicity_generalises_to_unseen_spellings(spark, nothing):
    # "grumblefoo" stands for an insult here
    rows = [(i, prose(i, 40) + (f" grumblefoo{SYLLABLES[i % 8]} grumblefoo" if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(1, prose(900, 40) + " grumblefoost grumblefooed grumblefooth"), (2, prose(901, 40)), (3, None), (4, "a" * 9000)]
    out = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(
        spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert out == {1: 1, 2: 0, 3: 0, 4: 0}
    assert toxicity.score_toxicity(nothing, model).collect() == []


def test_streaming_bpe_equals_the_library(docs, nothing, library):
    tokenizer, path = library["word_bpe_49k.json"], tokenizer_file("word_bpe_49k.json")
    out = transducer.encode_and_decode(docs, path).collect()
    for row in out:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == ids_of(tokenizer, row["doc_id"]) and row["n_tokens"] == len(ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert len(out) == len(TEXTS) and transducer.encode_and_decode(nothing, path).collect() == []
    long_word = "".join(random.Random(1).choices("theanis", k=12_000))  # far longer than the lookahead
    assert np.frombuffer(transducer.encode_text(path, long_word), "<u4").tolist() == tokenizer.encode(long_word).ids


def test_streaming_bpe_equals_the_library_on_every_character(library):
    """Also on code points that have no character yet, or got one lately."""
    path, tokenizer = tokenizer_file("word_bpe_49k.json"), library["word_bpe_49k.json"]
    texts = [f"a{chr(c)}b {chr(c)}1" for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    for text, code in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(transducer.encode_text(path, text), "<u4").tolist() == code.ids, ascii(text)


def test_token_files_return_what_went_in(spark, docs, nothing, library):
    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0, shard_ids=2000)
    out = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id in sorted(dict(TEXTS), key=lambda i: -1 if i is None else i):
        ids = np.frombuffer(out[doc_id]["token_ids"], "<u4").tolist()
        assert ids == ids_of(library["byte_bpe_50k.json"], doc_id) + [0] and out[doc_id]["start"] == start
        start += len(ids)
    some = token_files.read_token_files(spark, path, [12, 2, 999]).collect()
    assert sorted((r["doc_id"], r) for r in some) == [(i, out[i]) for i in (2, 12)]
    token_files.write_token_files(nothing, path + "-empty", tokenizer_file("byte_bpe_50k.json"), end_id=0)
    assert token_files.read_token_files(spark, path + "-empty").collect() == []


def test_grammar_decodes_any_range():
    for ids in ([], [7], [3] * 999, [1, 2, 3] * 700, np.random.default_rng(1).integers(0, 9, 5000)):
        ids = np.array(ids, dtype="<u4")
        grammar = compress(ids)
        assert expand(grammar, grammar.symbols).tolist() == ids.tolist()
        if len(ids) > 500:
            assert decode_range(grammar, 101, 333).tolist() == ids[101:434].tolist()
            assert len(grammar.symbols) < len(ids)


def test_grammar_leaves_no_pair_that_repeats():
    pick = np.random.default_rng(2)
    for ids in ([1, 2] * 2, [5] * 4, [5] * 3, [1, 2, 3, 9, 1, 2, 3], pick.integers(0, 40, 3000), pick.zipf(1.5, 3000) % 999,
                np.repeat(pick.integers(0, 5, 500), pick.integers(1, 9, 500)), pick.integers(0, 2 ** 31, 50).repeat(2)):
        grammar = compress(np.array(ids, dtype="<u4"))
        assert expand(grammar, grammar.symbols).tolist() == list(ids)
        ends = {}
        for i, pair in enumerate(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist())):
            assert i - ends.setdefault(pair, i) < 2, "a pair repeats without overlapping itself"


def test_suffix_array_orders_all_suffixes():
    pick = random.Random(2)
    for _ in range(1500):
        data = bytes(pick.randrange(pick.choice([1, 2, 4, 250])) for _ in range(pick.randrange(40)))
        assert suffix_array(data) == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_passages_are_cut_exactly(docs, nothing):
    holders: dict[bytes, int] = {}
    for i, _ in sorted((t for t in TEXTS if t[0]), key=lambda t: t[0]):
        data = text(i).encode()
        for k in range(len(data) - 49):
            holders.setdefault(data[k:k + 50], i)
    for row in repeated_passages.cut_repeated_passages(docs.where("doc_id is not null")).collect():
        data = text(row["doc_id"]).encode()
        gone = {k + j for k in range(len(data) - 49) if holders[data[k:k + 50]] < row["doc_id"] for j in range(50)}
        assert bytes(row["kept"]) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert row["n_removed"] == len(gone) and row["n_spans"] == sum(k - 1 not in gone for k in gone)
        assert row["document"]["shard"] == "kept"
    assert repeated_passages.cut_repeated_passages(nothing).collect() == []


def test_copies_of_a_stretch_are_sent_once(spark):
    found = repeated_passages.Stretches(np.frombuffer(BASE.encode(), np.uint8), 50)
    copies, ids = np.tile(found.whole, 40), np.repeat(np.arange(40)[::-1], len(found.whole))
    holders, number = repeated_passages.first_holders(copies, ids)
    assert len(holders) == len(set(found.whole.tolist())) and set(ids[holders]) == {0}
    assert (copies[holders][number] == copies).all()
    # made-up texts around one passage: only its first holder keeps it, whatever the order of rows
    passage = prose(70, 40)
    rows = [(i, f"{prose(400 + i, 30)} #{i}# {passage} %{i}%") for i in range(60)][::-1]
    out = repeated_passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["doc_id"] for r in out if passage.encode() in bytes(r["kept"])] == [0]
    assert all(r["n_removed"] >= len(passage) for r in out if r["doc_id"])


def test_near_duplicates_share_a_group(docs, nothing):
    out = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert out == {i: {2: 1, 3: 1, 7: 6}.get(i, i) for i, _ in TEXTS}
    assert near_duplicates.near_duplicates(nothing).collect() == []


def test_near_duplicate_chains_stay_whole(spark):
    """Made-up chains of texts that differ by one more word from step to step: no link may be lost."""
    rows = []
    for chain in range(3):
        words = prose(50 + chain, 100).split()
        for step in range(40):
            rows.append((1000 * chain + step, " ".join(words)))
            words[(7 * step) % 100] = f"new{step}"
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert out == {i: i // 1000 * 1000 for i, _ in rows}


def test_near_duplicates_may_differ_in_repetition(spark):
    """Made-up pairs: the second text repeats one line of the first two hundred times."""
    rows = []
    for i in range(0, 40, 2):
        words = prose(300 + i, 200).split()
        rows += [(i, " ".join(words)), (i + 1, " ".join(words + words[-8:] * 200))]
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in out} == {i: i // 2 * 2 for i, _ in rows}


def test_sketches_of_similar_texts_look_alike():
    rng = np.random.default_rng(5)
    for size in (1, 30, 300, 5000):
        shared = rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2)
        own = rng.integers(0, 2 ** 63, max(1, size), dtype=np.uint64) * np.uint64(2)
        marks = lambda items: np.frombuffer(near_duplicates.sketch(np.sort(items)), np.uint8)
        similar, other = marks(np.concatenate([shared, own[:size // 5]])), marks(own)
        assert near_duplicates.look_alike(marks(shared), np.stack([similar, other]), 0.8).tolist() == [True, False]


def test_language_model_prefers_its_own_kind_of_text(spark, nothing):
    rows = [(i, prose(i, 200)) for i in range(60)] + [(100, prose(100, 200)), (101, "zq xj " * 200), (102, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r["doc_id"]: r for r in language_model.score_texts(table, F.col("id") < 100).collect()}
    assert out[0]["train_tokens"] == 60 * 201 and out[102]["n_tokens"] == 1
    assert out[100]["score"] / 200 > 2 * out[101]["score"] / 400
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in out.values())
    assert language_model.score_texts(nothing, F.col("id") < 100).collect() == []


def plain_ppm(training: list[str], text: str) -> float:
    """Byte by byte, with one dictionary for all contexts."""
    follow = defaultdict(Counter)
    pad = lambda t: bytes([language_model.START]) * 5 + t.encode().lower() + bytes([language_model.END])
    for data in map(pad, training):
        for i in range(5, len(data)):
            for length in range(6):
                follow[data[i - length:i]][data[i]] += 1
    data, total = pad(text), 0.0
    for i in range(5, len(data)):
        out = set()
        for length in range(5, -1, -1):
            left = {b: n for b, n in follow[data[i - length:i]].items() if b not in out}
            if data[i] in left:
                total += math.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            if left:
                total += math.log10(0.5 * len(left) / sum(left.values()))
            out |= left.keys()
        else:
            total -= math.log10(256 - len(out))
    return total


def test_language_model_equals_a_plain_one(spark):
    texts = [prose(i, 30) for i in range(12)] + ["", "zq xj", "the \u00e9 THE", "q", "aaaaaaaaaaaa", BASE]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for training in (12, 1, 0):
        out = {r["doc_id"]: r for r in language_model.score_texts(table, F.col("id") < training).collect()}
        words = Counter(w for t in texts[:training] for w in [*t.lower().split(), None])
        for i, t in enumerate(texts):
            tokens = [*t.lower().split(), None]
            base = sum(math.log10((words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1))) for w in tokens)
            assert out[i]["n_known"] == sum(w in words for w in tokens)
            assert out[i]["base_score"] == pytest.approx(base)
            assert out[i]["score"] == pytest.approx(plain_ppm(texts[:training], t))


def test_runs_of_one_context_meet_only_once_each(spark, monkeypatch):
    runs = np.array([int.from_bytes(b"e " + bytes([a, b, 99, 100]), "big") for a in range(99) for b in range(99)], np.uint64)
    sizes = np.bincount(language_model.part_of(runs, 16), minlength=16)
    assert sizes.max() < 1.3 * sizes.mean()
    asked = pa.table({"part": [3] * 50, "runs": [runs.tobytes()] * 50, "run_counts": [np.full(len(runs), 2, "<u4").tobytes()] * 50})
    summed = language_model.sum_runs(asked, 16)
    assert summed["runs"].to_pylist() == [runs.tobytes()]
    assert set(np.frombuffer(summed["run_counts"][0].as_py(), "<i8")) == {100}
    # many blocks give the scores of a single one
    table = spark.createDataFrame([(i, prose(i, 80)) for i in range(60)], "doc_id long, text string")
    score = lambda: {r["doc_id"]: pytest.approx(tuple(r)) for r in language_model.score_texts(table, F.col("id") < 40).collect()}
    whole = score()
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    assert {i: tuple(r.expected) for i, r in score().items()} == whole


def test_many_equal_rows_without_id_are_scored_each(spark):
    table = spark.range(70_000).selectExpr("cast(null as long) doc_id", "if(id % 2 = 0, 'ab', 'a b c') text")
    table = table.unionByName(spark.range(70_000).selectExpr("cast(null as long) doc_id", "'x y' text"))
    out = language_model.score_texts(table, F.lit(False)).groupBy("n_tokens").count().collect()
    assert {r["n_tokens"]: r["count"] for r in out} == {2: 35_000, 4: 35_000, 3: 70_000}


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = np.round(pick.normal(size=(300, 12)), 1)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search.search(table.where("vec_id % 10 = 0"), table, 5, block=16).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 10):
        score = whole @ whole[q]
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [(r["vec_id"], r["score"]) for r in sorted(
            (r for r in found if r["query_id"] == q), key=lambda r: r["rank"])] == [(i, score[i]) for i in want]
    assert len(found) == 150
    # candidates in many shards, and a threshold carried from batch to batch
    spread = search.search(table.where("vec_id % 10 = 0"), table, 5, block=7, shard=50).collect()
    assert sorted(spread) == sorted(found)
    few = search.search(table.where("vec_id = 0"), table.where("vec_id < 3"), 5).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert search.search(table.where("vec_id = 0"), table.where("vec_id < 0"), 5).collect() == []
