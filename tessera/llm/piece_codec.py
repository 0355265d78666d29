"""SentencePiece encoding and decoding for merge-type vocabularies.

A normalised text starts as single characters. Every adjacent pair that forms a piece
of the vocabulary stands on an agenda, ordered by score and then by place; the
best pair is merged and its new neighbours join the agenda, until none is left.
No piece of common vocabularies continues over the start of a word, so texts are
encoded word by word and each worker remembers the words it has met. New words of equal
length are merged together, one pair of each at a time, in numpy arrays.

Each new word is checked against the sentencepiece library, a batch at a time. Were
they ever to differ, the library's ids are used and the text's ``corrected`` counts
the words concerned.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Words each worker remembers before it starts anew.
REMEMBERED = 100_000
#: Symbols of a word up to which it is merged together with others.
SHORT = 48
#: Bytes of text encoded at once.
CHUNK = 500_000


class Words(dict):
    """A number for every word, in order of appearance; ``new`` lists those not encoded yet."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class PieceCodec:
    def __init__(self, model: bytes):
        self.library = sp = library(model)
        ids = range(sp.get_piece_size())
        reserved = {i for i in ids if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)}
        self.ids = {sp.id_to_piece(i): i for i in ids if i not in reserved}
        self.order = {p: -sp.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in ids if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or sp.normalize("a") != f"{SPACE}a":
            raise ValueError("the vocabulary has pieces that continue over the start of a word")
        # Symbols are piece ids; characters that are no piece are negative, or unknown if longer pieces hold them.
        self.characters = -np.arange(1, 0x110001, dtype=np.int32)
        self.characters[[ord(c) for c in set(chain.from_iterable(self.ids)) - self.ids.keys()]] = self.unknown
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        # Each pair of pieces that forms a piece, by its code. The last place, -1, stands for no piece.
        pairs = np.fromiter(((self.ids[p[:k]] << 32 | self.ids[p[k:]], i) for p, i in self.ids.items() for k in range(1, len(p))
                             if p[:k] in self.ids and p[k:] in self.ids), np.dtype((np.int64, 2)))
        self.codes, self.merged = np.vstack([pairs[np.argsort(pairs[:, 0])], (2 ** 63 - 1, -1)]).T.copy()
        self.rank = np.full(len(ids) + 1, np.inf)
        self.rank[list(self.ids.values())] = [self.order[p] for p in self.ids]
        self.forget()

    def forget(self) -> None:
        self.words, self.found = Words(), np.empty(0, np.int32)
        self.starts, self.wrong = np.zeros(1, np.int64), np.empty(0, bool)

    def piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        code = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.codes, code)
        return np.where(self.codes[at] == code, self.merged[at], -1)

    def merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Final pieces of words given as one run of symbols, as word numbers with a row of pieces each.

        From the longest words to the shortest, every word merges its best pair and joins those that are
        one symbol shorter; words without a pair are done.
        """
        starts = np.cumsum(lengths) - lengths
        shorter = None
        for length in range(lengths.max(initial=0), 0, -1):
            word = np.flatnonzero(lengths == length)
            rows = symbols[starts[word, None] + np.arange(length)]
            pairs = self.piece_of(rows[:, :-1], rows[:, 1:])
            if shorter:
                word, rows, pairs = (np.concatenate(both) for both in zip((word, rows, pairs), shorter))
            if length == 1:
                yield word, rows
                return
            best = self.rank[pairs].argmin(1)
            piece = pairs[np.arange(len(word)), best]
            if (done := piece < 0).any():
                yield word[done], rows[done]
                word, rows, pairs, best, piece = (x[~done] for x in (word, rows, pairs, best, piece))
            each, columns = np.arange(len(word)), np.arange(length - 1)
            rows = np.take_along_axis(rows, columns + (columns > best[:, None]), 1)
            rows[each, best] = piece
            pairs = np.take_along_axis(pairs, columns[:-1] + (columns[:-1] >= best[:, None]), 1)
            for side, inside in ((best - 1, best > 0), (best, best < length - 2)):
                at, k = each[inside], side[inside]
                pairs[at, k] = self.piece_of(rows[at, k], rows[at, k + 1])
            shorter = word, rows, pairs

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised words, given without the space before each, in one run, and their number per word."""
        text = "".join([SPACE + w for w in words])
        symbols = self.characters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        partial = np.add.reduceat(symbols == self.unknown, np.cumsum(lengths) - lengths) > 0
        alone = {i: self.encode_word(words[i]) for i in np.flatnonzero(partial | (lengths > SHORT)).tolist()}
        plain = np.delete(np.arange(len(words)), list(alone))
        keep = np.repeat(np.isin(np.arange(len(words)), plain), lengths)
        parts = list(self.merge_together(symbols[keep], lengths[plain]))
        sizes = np.empty(len(words), np.int64)
        for word, rows in parts:
            sizes[plain[word]] = rows.shape[1]
            foreign = (rows < 0).any(1)
            for i, row in zip(plain[word[foreign]].tolist(), rows[foreign].tolist()):
                alone[i] = [p for x in row for p in ([x] if x >= 0 else self.spelled(chr(-x - 1)))]
        for i, ids in alone.items():
            sizes[i] = len(ids)
        starts, out = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int32)
        for word, rows in parts:
            out[starts[plain[word], None] + np.arange(rows.shape[1])] = rows
        for i, ids in alone.items():
            out[starts[i] : starts[i] + len(ids)] = ids
        return out, sizes

    def spelled(self, character: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, if the vocabulary has them."""
        return [self.bytes[b] for b in character.encode("utf-8")] if self.bytes else [self.unknown]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one normalised word of any length and with any characters."""
        ids = []
        for symbol in self.merge(list(SPACE + word)):
            ids.extend(self.spelled(symbol) if (found := self.ids.get(symbol)) is None else [found])
        return tuple(ids)

    def merge(self, symbols: list[str]) -> list[str]:
        """The agenda as a heap, for words of any length."""
        order = self.order.get
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [(score, i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                  if (score := order(a + b)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, merged = heapq.heappop(agenda)
            right = after[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != merged:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = merged, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                if (score := order(pair := merged + symbols[following])) is not None:
                    heapq.heappush(agenda, (score, left, pair))
            previous = before[left]
            if previous >= 0 and (score := order(pair := symbols[previous] + merged)) is not None:
                heapq.heappush(agenda, (score, previous, pair))
        return [s for s in symbols if s]

    def learn(self) -> None:
        """Encode the new words and check them; those that the library encodes otherwise take its ids."""
        new, self.words.new = self.words.new, []
        if not new:
            return
        ids, sizes = self.encode_words(new)
        plain = [w.replace(SPACE, " ") for w in new]
        theirs = self.library.encode(plain, num_threads=1)
        wrong = np.zeros(len(new), bool)
        counts = np.fromiter(map(len, theirs), np.int64, len(new))
        if (counts != sizes).any() or (np.fromiter(chain.from_iterable(theirs), np.int32, counts.sum()) != ids).any():
            mine = np.split(ids, np.cumsum(sizes)[:-1])
            for i, (word, text) in enumerate(zip(new, plain)):
                if mine[i].tolist() != theirs[i] and self.library.normalize(text) == SPACE + word:
                    mine[i], sizes[i], wrong[i] = np.array(theirs[i], np.int32), len(theirs[i]), True
            ids = np.concatenate(mine)
        self.found = np.concatenate([self.found, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.wrong = np.concatenate([self.wrong, wrong])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in one run, their number per text, and how many words of each the library corrected."""
        if len(self.words) > REMEMBERED:
            self.forget()
        split = [split_words(self.library.normalize(t)) for t in texts]
        ends = np.cumsum([0, *map(len, split)])
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
        self.learn()
        sizes = self.starts[words + 1] - self.starts[words]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.found[np.repeat(self.starts[words] - upto[:-1], sizes) + np.arange(upto[-1])]
        corrected = np.concatenate([[0], np.cumsum(self.wrong[words])])
        return ids, np.diff(upto[ends]), np.diff(corrected[ends])


def split_words(text: str) -> list[str]:
    """Words of a normalised text without the space mark before each; further marks stay with their word."""
    if SPACE * 2 not in text:
        return text[1:].split(SPACE) if text else []
    return [w[1:] for w in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)]


@lru_cache(2)
def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file's bytes, to be sent along with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring values of about ``CHUNK`` bytes together, so that few exist as Python objects at a time."""
    sizes = np.diff(np.frombuffer(batch.buffers()[1], np.int32)[batch.offset : batch.offset + len(batch) + 1]) if len(batch) else []
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def encode(text: Column, model: bytes, decoded: bool = False) -> Column:
    """Struct of ``ids`` and ``corrected`` for whole texts; a NULL or empty text has no ids.

    With ``decoded``, the struct also has the text that the ids give back. One function for both
    ways needs half the Python workers of two.
    """
    fields = ["ids", "corrected", "decoded"][: 2 + decoded]

    @F.arrow_udf("ids ARRAY<INT>, corrected INT" + ", decoded STRING" * decoded)
    def ids_of(batch: pa.Array) -> pa.Array:
        parts, back = [], []
        for part in slices(batch):
            parts.append(codec(model).encode([t or "" for t in part.to_pylist()]))
            if decoded:
                ids, sizes, _ = parts[-1]
                back.append(pa.array([library(model).decode(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1])], pa.string()))
        ids, sizes, corrected = map(np.concatenate, zip(*parts))
        parts.clear()
        pa.default_memory_pool().release_unused()  # workers live on between tasks
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
        return pa.StructArray.from_arrays([lists, pa.array(corrected, pa.int32()), *([pa.concat_arrays(back)] if decoded else [])], fields)
    return ids_of(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of each list of ids; NULL gives an empty text."""
    @F.arrow_udf("string")
    def text_of(batch: pa.Array) -> pa.Array:
        return pa.array([library(model).decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch], pa.string())
    return text_of(ids)
