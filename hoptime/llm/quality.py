"""Quality rules: simple repetition and symbol limits, then distribution divergence.

Every text is reduced to two histograms: its characters by class and its
common words. Both are compared with references of its language by
Jensen-Shannon distance. The references are measured on the corpus itself:
the median share of each bin over all different texts that pass the simple
limits, so neither junk nor copies shift them. How far common words may stray
is measured on the same texts, and always less than a text without any common
word does. Short texts have unsteady histograms and are not judged by them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrow_rows import RowBuffer, texts_of
from hoptime.session import scratch_root

# Very common words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be at by this from or an",
    "de": "der die und das den von zu ist des nicht mit sich ein eine dem auf für als im es",
    "fr": "la le les et des un une du est en que pour dans qui par sur au pas il plus",
    "es": "la que el los se del las un por con una su para al lo como no más es y",
}
VOCABULARY = sorted({w.encode() for words in COMMON_WORDS.values() for w in words.split()})
LISTED = frozenset(VOCABULARY)

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Character classes, by byte: small letters, capitals, digits, white space, sentence marks, other
# marks, letters beyond ASCII (their first byte); continuation bytes are not counted.
CLASSES = 7
_class_of = np.full(256, 5, dtype=np.uint8)
_class_of[[*range(97, 123)]], _class_of[[*range(65, 91)]], _class_of[[*range(48, 58)]] = 0, 1, 2
_class_of[[*SPACES.encode()]], _class_of[[*b".,;:'\"?-()"]] = 3, 4
_class_of[0xC0:], _class_of[0x80:0xC0] = 6, CLASSES

_words_only = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))

FEATURES = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("text_key", pa.int64()),
                      *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                      ("classes", pa.list_(pa.float64())), ("common", pa.list_(pa.float64()))])
FEATURES_SQL = ("doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, "
                "n_dup_lines long, n_repeat_words long, classes array<double>, common array<double>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count, total, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(text: str) -> tuple:
    """Counts and histograms of one text, as in FEATURES from ``n_words`` on."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    classes = np.bincount(_class_of[np.frombuffer(data, np.uint8)], minlength=CLASSES + 1)[:CLASSES]
    plain = data.translate(_words_only).split()
    found = Counter(w for w in plain if w in LISTED)
    common = [found[w] for w in VOCABULARY]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            (classes / max(1, len(text))).tolist(),
            (np.array([*common, len(plain) - sum(common)]) / max(1, len(plain))).tolist())


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms of equal length."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))


def _scaled(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda s, x: s + x)
    return F.transform(histogram, lambda x: x / total)


def references(features: DataFrame, least_words: int, word_spreads: float) -> DataFrame:
    """One row per known language: the median share of every bin, scaled to sum to 1, and the limit of word distance.

    The limit lies ``word_spreads`` standard deviations above the median
    distance, the deviation taken from the upper quartile. It stays between 0.6
    and 0.9 of the distance of a text without common words, so that such a text
    always exceeds it and a few texts that are much alike do not narrow it.
    """
    fit = (features.where(F.col("lang").isin(*COMMON_WORDS) & ~F.col("base_failed") & (F.col("n_words") >= least_words))
           .dropDuplicates(["text_key"]))
    bins = {"classes": CLASSES, "common": len(VOCABULARY) + 1}
    medians = fit.groupBy("lang").agg(*[
        F.array(*[F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)]).alias(name)
        for name, n in bins.items()])
    usual = medians.select("lang", *[_scaled(F.col(name)).alias(f"usual_{name}") for name in bins])
    none = F.array(*[F.lit(0.0)] * len(VOCABULARY), F.lit(1.0))
    spread = (fit.join(F.broadcast(usual), "lang").groupBy("lang")
              .agg(F.percentile_approx(js_distance(F.col("common"), F.col("usual_common")), [0.5, 0.75], 1000).alias("d")))
    middle, upper = F.col("d")[0], F.col("d")[1]
    bare = js_distance(none, F.col("usual_common"))
    limit = F.least(0.9 * bare, F.greatest(0.6 * bare, middle + word_spreads * (upper - middle) / 0.6745))
    return usual.join(F.broadcast(spread), "lang").select(*usual.columns, limit.alias("most_word_distance"))


def judge_quality(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  base_words: int = 50, least_words: int = 100, most_class_distance: float = 0.2,
                  word_spreads: float = 3.0) -> DataFrame:
    """Counts, distances and a verdict for every document.

    ``base_failed``: fewer than ``base_words`` words, or more than half of
    them in repeated three-word windows. Otherwise a text of at least
    ``least_words`` words is kept if both its distances to the reference of
    its language stay within the limits: ``most_class_distance`` for characters,
    and for common words ``word_spreads`` standard deviations above what is
    usual in the language. Texts in a language without a
    reference, or without a language, are kept.

    A null text counts as empty and fails; repeated rows are judged each; an
    empty table gives no rows; other columns are not read.
    """
    scratch_root(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowBuffer(FEATURES)
        for batch in batches:
            for doc_id, lang, key, text in zip(batch["id"].to_pylist(), batch["lang"].to_pylist(),
                                               batch["text_key"].to_pylist(), texts_of(batch["text"])):
                yield from out.add((doc_id, lang, key, *measure(text)))
        yield from out.flush()

    failed = (F.col("n_words") < base_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    features = (df.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                          F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
                .mapInArrow(run, FEATURES_SQL).withColumn("base_failed", failed).checkpoint())
    usual = references(features, 2 * base_words, word_spreads)  # at most one row per language of COMMON_WORDS
    judged = features.join(F.broadcast(usual), "lang", "left").withColumns({
        "class_distance": js_distance(F.col("classes"), F.col("usual_classes")),
        "word_distance": js_distance(F.col("common"), F.col("usual_common"))})
    strange = (F.col("n_words") >= least_words) & (
        (F.col("class_distance") > most_class_distance) | (F.col("word_distance") > F.col("most_word_distance")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
                         "class_distance", "word_distance")
