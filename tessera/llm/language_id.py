"""Language identification with labelled spans of mixed-language text.

Words are runs of letters. The script of a word, found from code point ranges,
leaves only the languages written in it. Letter trigrams, counted in training
texts, score the word for each of those. A Viterbi search then finds the best
language for every word, where each switch costs a penalty, so that spans follow
real changes of language and not single odd words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import chunks
from tessera.session import ship_package, stage

#: First and last code point of the main blocks of each script.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
BITS = 17
#: Code points handled at once; a longer text is handled alone.
CHUNK = 1_000_000
RESULT = "lang STRING, score DOUBLE, known DOUBLE, spans ARRAY<STRUCT<lang: STRING, first_word: INT, words: INT>>"


@lru_cache(1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and the number of its script (0: other)."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    script = np.zeros(0x110000, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = k
    return letter, script


def letters(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Trigram slot and script of each letter, index of each word's first letter, and word count per text."""
    letter, script = tables()
    codes = np.frombuffer(("\n" + "\n".join(texts).lower() + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(letter[codes], codes, 0)
    at = np.flatnonzero(codes)
    slot = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at]
    slot = (slot * np.uint32(0x85EBCA6B) + codes[at + 1]) * np.uint32(0xC2B2AE35) >> np.uint32(32 - BITS)
    first = np.flatnonzero(codes[at - 1] == 0)
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    counts = np.diff(np.searchsorted(at[first], ends, side="right"), prepend=0)
    return slot, script[codes[at]], first, counts


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log probability of each trigram slot per language; ``writes``: script by language."""
    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    def label(self, texts: list[str], penalty: float) -> list[tuple[str, float, float, list[tuple[str, int, int]]]]:
        slot, script, first, counts = letters(texts)
        if not len(first) or not self.languages:
            return [("und", 0.0, 0.0, [])] * len(texts)
        scores = np.add.reduceat(self.weights[slot], first, axis=0)
        size = np.diff(first, append=len(slot))
        allowed = self.writes[script[first]]
        known = allowed.any(1)
        scores = np.where(allowed | ~known[:, None], scores, scores.min() - penalty * 4)
        scores[~known] = 0  # no language writes this script: the word tells nothing
        path = viterbi(scores, counts, penalty)
        return [self._summary(path[e - n : e], size[e - n : e], known[e - n : e])
                for n, e in zip(counts, np.cumsum(counts))]

    def _summary(self, path: np.ndarray, size: np.ndarray, known: np.ndarray):
        if not len(path):
            return "und", 0.0, 0.0, []
        share = np.bincount(path, size * known, len(self.languages)) + (size * ~known).sum() / len(self.languages)
        best = int(share.argmax())
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        spans = zip(starts.tolist(), np.diff(starts, append=len(path)).tolist())
        return (self.languages[best], float(min(1.0, share[best] / size.sum())), float((size * known).sum() / size.sum()),
                [(self.languages[path[s]], s, n) for s, n in spans])


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language for each word (rows of ``scores``) of texts with ``counts`` words.

    All texts advance together, word by word, the longest first, so that those
    still running are always the first rows.
    """
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
    total = np.zeros((len(counts), scores.shape[1]), scores.dtype)
    came = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t, n in enumerate(running):
        here, rows = total[:n], begin[:n] + t
        best = here.argmax(1)
        switched = here[np.arange(n), best][:, None] - penalty
        came[rows] = np.where(switched > here, best[:, None], own)
        total[:n] = np.maximum(here, switched) + scores[rows]
    path = np.empty(len(scores), np.int16)
    last = total.argmax(1).astype(np.int16)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        rows = begin[:n] + t
        path[rows] = last[:n]
        last[:n] = came[rows, last[:n]]
    return path


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letters per language and trigram slot, and per script as negative slots."""
    seen: dict[str, np.ndarray] = {}
    scripts = len(SCRIPTS) + 1
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = seen.setdefault(lang, np.zeros(scripts + (1 << BITS), np.int64))
            for part in chunks(texts.tolist(), CHUNK):
                slot, script, _, _ = letters(part)
                counts[:scripts] += np.bincount(script, minlength=scripts)
                counts[scripts:] += np.bincount(slot, minlength=1 << BITS)
    for lang, counts in seen.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "slot": used - scripts, "n": counts[used]})


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 3000, min_script: float = 0.02) -> LanguageModel:
    """Learn from labelled texts; rows without a language or text are left out.

    Each language gives all its texts, or a repeatable random sample of about
    ``per_language`` if it has more. The driver receives at most one count for each
    language and trigram slot. A language is written in the scripts that hold at
    least ``min_script`` of its letters.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    # Written first, so that Spark knows how small it is and doesn't shuffle the texts for it.
    sizes = stage(rows.groupBy("lang").agg((per_language / F.count("*")).alias("rate")), "language-rates")
    sample = rows.join(sizes, "lang").where(
        F.pmod(F.xxhash64(F.lit("languages"), "key"), F.lit(1_000_000)) < F.col("rate") * 1_000_000)
    counted = (sample.select("lang", "text").mapInPandas(count_trigrams, "lang STRING, slot INT, n LONG")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counted["lang"].unique()))
    scripts = len(SCRIPTS) + 1
    counts = np.zeros((scripts + (1 << BITS), len(languages)))
    counts[counted["slot"] + scripts, [languages.index(x) for x in counted["lang"]]] = counted["n"]
    letters_in, grams = counts[:scripts], counts[scripts:] + 0.1
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32),
                         letters_in >= min_script * np.maximum(letters_in.sum(0), 1))


def identify(text: Column, model: LanguageModel, penalty: float = 15.0) -> Column:
    """Struct of a text's main language, its share of the letters, and the spans by word.

    ``known`` is the share of letters in scripts that some known language uses.
    A NULL text, or one without letters, is ``und`` with score 0. Letters of
    scripts that no known language uses count in equal parts for all languages.
    """
    @F.pandas_udf(RESULT)
    def label(series: pd.Series) -> pd.DataFrame:
        found = [x for part in chunks(series.fillna("").tolist(), CHUNK) for x in model.label(part, penalty)]
        return pd.DataFrame({"lang": [x[0] for x in found], "score": [x[1] for x in found], "known": [x[2] for x in found],
                             "spans": [[{"lang": a, "first_word": s, "words": n} for a, s, n in x[3]]
                                       for x in found]}, columns=["lang", "score", "known", "spans"])
    return label(text)
