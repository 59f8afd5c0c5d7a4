"""Alignment of two tokenizers against plain loops over every token, and the perfect hash."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hoptime.llm import queries
from hoptime.llm.perfect_hash import PerfectHash
from hoptime.llm.token_alignment import align_tokenizers
from hoptime.llm.tokens import SPLIT_PATTERN, byte_of_symbol, encode, load_encoding, tokenizer_file

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    (1, "The transducer's output, re-aligned twice."), (2, "The transducer's output, re-aligned twice."), (3, None),
    (4, ""), (5, " leading and  double   spaces "), (6, "line\nbreak\tand tab"), (7, "日本語 é ﬁ 😀 ΑΣ"),
    (8, "▁ is changed, so this one has no tokens"), (9, "<|endoftext|> <s> plain </s>"), (None, "no id"),
    (9, "an id twice"), (10, "tion " * 30_000), (11, "x"),
]


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def tokens(text: str | None) -> tuple[list[int], list[int], list[tuple[int, int]], list[tuple[int, int]]]:
    a, b = Tokenizer.from_file(tokenizer_file(A_FILE)), sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(B_FILE))
    a.encode_special_tokens = True
    if not text:
        return [], [], [], []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    to_byte = byte_of_symbol()
    a_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b.id_to_piece(i)) for i in b_ids)]
    raw = (" " + text).encode()
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return [], [], [], []
    return a_ids, b_ids, spans(a_bytes), spans(b_bytes)


def by_loops() -> list[tuple]:
    links, groups, sizes = [], [], []
    for _, text in TEXTS:
        a, b, a_at, b_at = tokens(text)
        mine, start = [], 0
        for i, (s, e) in enumerate(a_at):
            while start < len(b_at) and b_at[start][1] <= s:
                start += 1
            j = start
            while j < len(b_at) and b_at[j][0] < e:
                mine.append((a[i], b[j]))
                j += 1
        links.append(mine)
        both, i, j, parts = {e for _, e in a_at} & {e for _, e in b_at}, 0, 0, []
        for end in sorted(both):
            k, m = next(k for k in range(i, len(a)) if a_at[k][1] == end), next(
                m for m in range(j, len(b)) if b_at[m][1] == end)
            parts.append(",".join(map(str, a[i:k + 1])) + "|" + ",".join(map(str, b[j:m + 1])))
            i, j = k + 1, m + 1
        groups.append(parts)
        sizes.append((len(a), len(b)))
    counts = Counter(p for mine in links for p in mine)
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return sorted((str(doc_id), *size, len(parts), len(mine), sum(counts[p] == best[p[1]] for p in mine),
                   sum(counts[p] for p in mine), ";".join(parts))
                  for (doc_id, _), size, parts, mine in zip(TEXTS, sizes, groups, links))


@pytest.mark.parametrize("most_pairs", [4_000_000, 20])
def test_alignment_equals_loops_over_all_tokens(spark, most_pairs):
    """Also with other columns named like those of the result, and with the pairs counted in several parts."""
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in TEXTS],
                               "doc_id long, text string, row int, groups string").repartition(4)
    got = align_tokenizers(df, tokenizer_file(A_FILE), tokenizer_file(B_FILE), most_pairs=most_pairs)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((str(r["doc_id"]), *(r[c] for c in columns)) for r in got.collect()) == by_loops()


def test_table_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, tokenizer_file(A_FILE), tokenizer_file(B_FILE)).collect() == []


def test_stored_documents_carry_checksums_of_their_groups(spark, tmp_path):
    spark.createDataFrame(TEXTS, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((str(r["doc_id"]), r["groups_sha256"]) for r in queries.aligned_tokenizers(spark, str(tmp_path)).collect())
    assert got == sorted((row[0], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in by_loops())


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 2 ** 63, 50_000).astype(np.uint64))
    numbered = PerfectHash(keys)
    assert sorted(numbered.numbers(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash(keys[:0]).numbers(keys)) == len(keys)


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000, "a" + "\n" * 1_100_000 + "b", " " * 1_100_000 + "<|endoftext|>b"])
def test_very_long_white_space_gets_the_usual_ids(text):
    path = tokenizer_file(A_FILE)
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode(load_encoding(path), text).tolist() == want


def test_ids_around_spaces_are_those_of_the_tokenizers_library():
    path = tokenizer_file(A_FILE)
    encoding, library = load_encoding(path), Tokenizer.from_file(path)
    rng = np.random.default_rng(5)
    parts = [" ", "  ", "\n", "\t", "\u3000", "\x1c", "\x85", "a", "b's", "\u00e9", "1", ".", "<|endoftext|>"]
    for _ in range(2000):  # texts made up for the test
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        assert encode(encoding, text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoding_takes_plain_words_without_looking_ahead():
    assert "(?" not in SPLIT_PATTERN  # a pattern with lookahead takes almost twice as long
