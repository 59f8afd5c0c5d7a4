"""Cut passages that an earlier document already holds, found with suffix arrays.

A string of ``length`` bytes is represented by one of its shorter pieces, the
one with the smallest hash, so equal strings have equal pieces wherever they
stand. First the corpus is asked which pieces occur in more than one document.
Only the stretches around those pieces are then brought together by piece, equal
ones of a block once, for the smallest id that holds them: all later holders in
the block repeat that one, so a common passage does not crowd its piece. A
suffix array over them puts equal strings next to each other, and every string
whose neighbours include an earlier document is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoptime.llm.blocks import ask_corpus, finish_blocks, in_blocks
from hoptime.llm.rolling import Substrings, counted, mix
from hoptime.llm.suffix_array import suffix_array

PIECE = 32
PLACE = np.uint64((1 << 31) - 1)  # bits that hold a place in a text; the others hold the upper bits of a hash
MARK = b"\xff"  # stands for the piece in a stretch; never part of UTF-8

PIECES = "block int, part int, pieces binary"
SHARED = "block int, part int, shared binary"
STRETCHES = "block int, part int, pieces binary, docs binary, lengths binary, bytes binary"
COVERED = "block int, part int, covered binary"
CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


class Stretches:
    """A text cut into overlapping stretches, one for each run of strings with the same piece."""

    def __init__(self, data: np.ndarray, length: int):
        self.length = length
        self.first = self.last = self.place = np.zeros(0, dtype=np.int64)
        self.pieces = self.whole = np.zeros(0, dtype=np.uint64)
        strings = len(data) - length + 1
        if strings <= 0:
            return
        substrings = Substrings(data)
        least, span, width = substrings.unmixed(PIECE), 1, length - PIECE + 1
        least = least & ~PLACE | np.arange(len(least), dtype=np.uint64)
        while span < width:  # the smallest hash among ``span`` pieces and its place, the first if equal
            step = min(span, width - span)
            least = np.minimum(least[step:], least[:-step])
            span += step
        self.first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.last = np.append(self.first[1:], strings) - 1
        self.place = (least[self.first] & PLACE).astype(np.int64)
        self.pieces = substrings.hash(self.place, self.place + PIECE)
        self.whole = substrings.hash(self.first, self.last + length)


def first_holders(whole: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct stretch stands with its smallest id, and for every stretch the number of its distinct one."""
    order = np.lexsort((ids, whole))
    new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])[:len(whole)]
    number = np.empty(len(whole), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _by_part(part: np.ndarray, parts: int) -> list[np.ndarray]:
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def with_likeness(stretches: list[bytes], length: int) -> list[int]:
    """Which of the stretches around one piece may share a string of ``length`` symbols with another.

    Such a string holds MARK. Wherever it begins, it covers one of a few fixed
    windows around MARK. Who shares none of these with another is left out.
    """
    step = -(-length // 4)
    windows = [(first, max(1, length - first - step + 1)) for first in range(0, length, step)]  # bytes before MARK, and from it on
    marks = [stretch.index(MARK) for stretch in stretches]
    alike = set()
    for before, after in windows:
        seen: dict[bytes, int] = {}
        for i, (stretch, at) in enumerate(zip(stretches, marks)):
            if before <= at <= len(stretch) - after:
                other = seen.setdefault(stretch[at - before:at + after], i)
                if other != i:
                    alike |= {other, i}
    return sorted(alike)


def earlier_strings(pieces: np.ndarray, docs: np.ndarray, stretches: list[bytes], length: int,
                    at_once: int = 20_000) -> np.ndarray:
    """For every stretch, a bit for each of its strings that a document with a smaller id holds too.

    MARK stands for the piece in every stretch, so a string of ``length``
    bytes has ``length - PIECE + 1`` symbols here. Whole pieces share a suffix
    array until it has ``at_once`` bytes: what sorting it takes then fits the
    processor's cache.
    """
    length -= PIECE - 1
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    texts = np.fromiter(map(hash, stretches), np.int64, len(stretches))
    order = np.lexsort((docs, texts, pieces))
    other_piece = np.append(True, pieces[order][1:] != pieces[order][:-1])[:len(order)]
    new = other_piece | np.append(True, texts[order][1:] != texts[order][:-1])[:len(order)]
    first = order[new]  # each distinct stretch, in the document with the smallest id
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    known = np.zeros(len(first), dtype=np.uint64)

    def compare(group: list[int]) -> None:
        at = first[group]
        text, size = b"".join([stretches[i] for i in at.tolist()]), sizes[at]
        owner = np.repeat(np.arange(len(at)), size)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
        suffixes = np.array(suffix_array(text))
        suffixes = suffixes[(inside + length <= size[owner])[suffixes]]
        strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)[suffixes]
        string = np.cumsum(np.append(True, (strings[1:] != strings[:-1]).any(axis=1)))
        owner, inside = owner[suffixes], inside[suffixes]
        piece, doc = pieces[at][owner], docs[at][owner]
        order = np.lexsort((doc, piece, string))  # the same bytes around another piece are another string
        string, piece, doc = string[order], piece[order], doc[order]
        starts = np.flatnonzero(np.append(True, (string[1:] != string[:-1]) | (piece[1:] != piece[:-1])))
        later = order[doc > np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))]
        np.bitwise_or.at(known, np.array(group)[owner[later]], np.uint64(1) << inside[later].astype(np.uint64))

    bounds = np.append(np.flatnonzero(other_piece[new]), len(first))
    several = np.flatnonzero(np.diff(bounds) > 1)
    group, size = [], 0
    for start, end in zip(bounds[several].tolist(), bounds[several + 1].tolist()):
        around = [stretches[i] for i in first[start:end].tolist()]
        alike = with_likeness(around, length)
        group += [start + i for i in alike]
        size += sum(len(around[i]) for i in alike)
        if size > at_once:
            compare(group)
            group, size = [], 0
    if group:
        compare(group)
    all_strings = np.uint64(0xFFFFFFFFFFFFFFFF) >> (63 - (sizes - length)).astype(np.uint64)
    return np.where(docs > docs[first][number], all_strings, known[number]).astype("<u8")


def cut_repeated_passages(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                          parts_per_block: float = 0.5, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in an earlier document.

    Earlier means a smaller id; strings are judged on the texts as given.
    Returns the number of bytes, of removed bytes and of removed runs, and the
    bytes that stay, joined (``kept``). With ``whole_characters``, a character
    goes as soon as one of its bytes does, so that ``kept`` is valid text. The
    other columns of the row are in the struct ``document``.

    A null text counts as empty. Of rows with equal ids none is earlier than
    the other, and a null id is earlier than none and later than all. An empty
    table gives no rows.
    """
    if not PIECE < length <= PIECE + 63:
        raise ValueError(f"length must be {PIECE + 1} to {PIECE + 63}")
    given = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text_col])
    docs, blocks = in_blocks(df, id_col, text_col, given.alias("document"))
    result = StructType.fromDDL(CUT).add("document", docs.schema["document"].dataType)
    parts = max(1, round(blocks * parts_per_block))
    latest = (1 << 63) - 1

    def part_of(pieces: np.ndarray) -> np.ndarray:
        return (mix(pieces, 5) % np.uint64(parts)).astype(np.int64)

    def buffers(block: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(text.encode(), np.uint8) for text in block["text"].to_pylist()]

    def ask(block: pa.Table) -> pa.Table:
        """Each distinct piece of the block; the last bit tells whether two of its documents hold it."""
        found = [counted(Stretches(data, length).pieces)[0] for data in buffers(block)]
        pieces, holders = counted(np.concatenate(found))
        several = holders > 1
        brief = ((pieces >> np.uint64(32)).astype("<u4") & np.uint32(0xFFFFFFFE)) | several.astype("<u4")
        split = _by_part(part_of(pieces), parts)
        return pa.table([pa.array([block["block"][0].as_py()] * parts, pa.int32()), pa.array(range(parts), pa.int32()),
                         pa.array([brief[i].tobytes() for i in split], pa.binary())], names=["block", "part", "pieces"])

    def answer(asked: pa.Table) -> pa.Table:
        """The same pieces, with the last bit set if several documents hold them."""
        each = [np.frombuffer(x, "<u4") for x in asked["pieces"].to_pylist()]
        pieces = np.sort(np.concatenate(each))
        same = (pieces[1:] >> 1) == (pieces[:-1] >> 1)
        shared = np.concatenate([pieces[1:][same] >> 1, pieces[pieces & 1 == 1] >> 1])
        shared = np.sort(shared)
        out = []
        for x in each:
            at = np.minimum(np.searchsorted(shared, x >> 1), max(0, len(shared) - 1))
            out.append(np.packbits(shared[at] == x >> 1).tobytes() if len(shared) else b"\0" * -(-len(x) // 8))
        return pa.table([asked["block"], asked["part"], pa.array(out, pa.binary())], names=["block", "part", "shared"])

    def shared_stretches(block: pa.Table, answers: pa.Table) -> tuple:
        """Texts, and of all stretches whose piece is shared: document, id, bounds, piece and hash."""
        texts = buffers(block)
        cuts = [Stretches(data, length) for data in texts]
        doc = np.repeat(np.arange(len(texts)), [len(c.pieces) for c in cuts])
        pieces, first, last, place, whole = (np.concatenate([getattr(c, name) for c in cuts])
                                             for name in ("pieces", "first", "last", "place", "whole"))
        distinct = counted(pieces)[0]
        flags = np.zeros(len(distinct), dtype=bool)
        replies = {row["part"]: row["shared"] for row in answers.to_pylist()}
        for number, at in enumerate(_by_part(part_of(distinct), parts)):
            if len(at):
                flags[at] = np.unpackbits(np.frombuffer(replies[number], np.uint8))[:len(at)]
        wanted = distinct[flags]
        at = np.minimum(np.searchsorted(wanted, pieces), max(0, len(wanted) - 1))
        keep = np.flatnonzero(wanted[at] == pieces) if len(wanted) else np.zeros(0, int)
        ids = np.array([latest if i is None else i for i in block["id"].to_pylist()], dtype="<i8")
        return texts, doc[keep], ids[doc[keep]], first[keep], last[keep], place[keep], pieces[keep], whole[keep]

    def in_order(block: pa.Table) -> pa.Table:
        """Rows arrive in any order, but ``show`` and ``cut`` must see the same one."""
        return block.sort_by([("id", "ascending"), ("text", "ascending")])

    def show(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_order(block)
        texts, doc, ids, first, last, place, pieces, whole = shared_stretches(block, answers)
        holders, _ = first_holders(whole, ids)
        doc, ids, first, last, place, pieces = (x[holders] for x in (doc, ids, first, last, place, pieces))
        raw = [data.tobytes() for data in texts]
        rows = []
        for number, at in enumerate(_by_part(part_of(pieces), parts)):
            stretches = [raw[d][a:p] + MARK + raw[d][p + PIECE:b + length] for d, a, p, b in zip(
                doc[at].tolist(), first[at].tolist(), place[at].tolist(), last[at].tolist())]
            rows.append((block["block"][0].as_py(), number, pieces[at].tobytes(), ids[at].tobytes(),
                         np.array([len(s) for s in stretches], dtype="<u1").tobytes(), b"".join(stretches)))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), *[pa.binary()] * 4))],
                        names=["block", "part", "pieces", "docs", "lengths", "bytes"])

    def judge(shown: pa.Table) -> pa.Table:
        pieces, docs, stretches, sizes = [], [], [], []
        for row in shown.to_pylist():
            pieces.append(np.frombuffer(row["pieces"], "<u8"))
            docs.append(np.frombuffer(row["docs"], "<i8"))
            ends = np.cumsum(np.frombuffer(row["lengths"], "<u1"), dtype=np.int64).tolist()
            stretches += [row["bytes"][a:b] for a, b in zip([0, *ends], ends)]
            sizes.append(len(ends))
        bits = earlier_strings(np.concatenate(pieces), np.concatenate(docs), stretches, length)
        return pa.table([shown["block"], shown["part"],
                         pa.array([x.tobytes() for x in np.split(bits, np.cumsum(sizes)[:-1])], pa.binary())],
                        names=["block", "part", "covered"])

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = in_order(block)
        flags = answers.filter(pc.is_valid(answers["shared"]))
        texts, doc, ids, first, last, _, pieces, whole = shared_stretches(block, flags)
        holders, number_of = first_holders(whole, ids)
        covered = {row["part"]: row["covered"] for row in answers.to_pylist() if row["covered"] is not None}
        bits = np.zeros(len(holders), dtype=np.uint64)
        for number, at in enumerate(_by_part(part_of(pieces[holders]), parts)):
            if len(at):
                bits[at] = np.frombuffer(covered[number], "<u8")
        all_strings = np.uint64(0xFFFFFFFFFFFFFFFF) >> (63 - (last - first)).astype(np.uint64)
        bits = np.where(ids > ids[holders][number_of], all_strings, bits[number_of])
        string = np.arange(length - PIECE + 1, dtype=np.uint64)
        row, offset = np.nonzero((bits[:, None] >> string) & np.uint64(1))
        begins, of = first[row] + offset, doc[row]
        limits = np.searchsorted(of, np.arange(len(texts) + 1))
        out = []
        for i, (doc_id, data) in enumerate(zip(block["id"].to_pylist(), texts)):
            mine = begins[limits[i]:limits[i + 1]]
            depth = np.bincount(mine, minlength=len(data) + 1) - np.bincount(mine + length, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:len(data)] > 0
            if whole_characters and gone.any():
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = (np.bincount(character, gone) > 0)[character]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        return pa.table([*(pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))), block["document"]],
                        names=result.names)

    shared = ask_corpus(docs, ask, PIECES, answer, SHARED)
    judged = finish_blocks(docs, shared, show, STRETCHES).groupBy("part").applyInArrow(judge, COVERED)
    answers = (shared.withColumn("covered", F.lit(None).cast("binary"))
               .unionByName(judged.withColumn("shared", F.lit(None).cast("binary"))))
    return finish_blocks(docs, answers, cut, result)
