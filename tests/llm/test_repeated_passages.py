"""Strings that stretches share, against a plain search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hoptime.llm import repeated_passages as R


def _plain(pieces: list[int], docs: list[int], stretches: list[bytes], symbols: int) -> list[int]:
    first: dict[tuple[int, bytes], int] = {}
    strings = [[(piece, s[i:i + symbols]) for i in range(len(s) - symbols + 1)] for piece, s in zip(pieces, stretches)]
    for doc, several in zip(docs, strings):
        for key in several:
            first[key] = min(first.get(key, doc), doc)
    return [sum((doc > first[key]) << i for i, key in enumerate(several)) for doc, several in zip(docs, strings)]


@pytest.mark.parametrize("length", [33, 34, 35, 37, 50, 95])
def test_earlier_strings_equal_a_plain_search(length):
    """The stretches are random letters around MARK, made up for this test."""
    rng, symbols = random.Random(length), length - R.PIECE + 1
    pieces, docs, stretches = [], [], []
    for doc in range(600):
        before = rng.randrange(symbols)
        after = rng.randint(symbols - 1 - before, symbols - 1)
        letters = bytes(rng.choices(b"ab", [30, 1], k=before + after))
        stretches.append(letters[:before] + R.MARK + letters[before:])
        pieces.append(rng.randrange(5))
        docs.append(rng.randrange(400))
    got = R.earlier_strings(np.array(pieces, np.uint64), np.array(docs), stretches, length, at_once=2000).tolist()
    assert got == _plain(pieces, docs, stretches, symbols)
    assert any(got) and not all(got)


def test_only_stretches_that_can_share_a_string_are_sorted(monkeypatch):
    """Around one common piece, two stretches share a string and hundreds share nothing."""
    sorted_bytes = []
    monkeypatch.setattr(R, "suffix_array", lambda text, real=R.suffix_array: sorted_bytes.append(len(text)) or real(text))
    rng = random.Random(1)
    alone = [b"%09d" % rng.randrange(10 ** 9) + R.MARK + b"%09d" % rng.randrange(10 ** 9) for _ in range(300)]
    stretches = [b"x" * 10 + R.MARK + b"y" * 8, b"z" + b"x" * 10 + R.MARK + b"y" * 8, *alone]
    got = R.earlier_strings(np.ones(len(stretches), np.uint64), np.arange(len(stretches)), stretches, 50)
    assert got.tolist() == [0, 0b10] + [0] * len(alone)
    assert sum(sorted_bytes) < 100


def test_suffix_arrays_stay_small_however_many_pieces_are_shared(monkeypatch):
    """Each of 3,000 pieces stands in two stretches that share a string."""
    sorted_bytes = []
    monkeypatch.setattr(R, "suffix_array", lambda text, real=R.suffix_array: sorted_bytes.append(len(text)) or real(text))
    stretches = [b"x" * 9 + R.MARK + b"y" * 9, b"z" + b"x" * 9 + R.MARK + b"y" * 9] * 3000
    got = R.earlier_strings(np.arange(6000, dtype=np.uint64) // np.uint64(2), np.arange(6000), stretches, 50)
    assert got.tolist() == [0, 0b10] * 3000
    assert sum(sorted_bytes) == 39 * 3000 and max(sorted_bytes) < 21_000


def test_equal_strings_have_the_same_piece_wherever_they_stand():
    """Strings with one piece several times, behind beginnings of different lengths."""
    for string in (b"a" * 50, b"ab" * 25, b"abc" * 16 + b"ab", bytes(range(40, 90))):
        found = set()
        for before in (0, 1, 7, 64, 1000):
            cut = R.Stretches(np.frombuffer(b"-" * before + string + b"+" * 9, np.uint8), 50)
            i = np.searchsorted(cut.first, before, side="right") - 1
            found.add((int(cut.pieces[i]), int(cut.place[i]) - before))
        assert len(found) == 1
