"""Spelling variants: words of a corpus that differ by one letter, grouped under the usual form.

The vocabulary is an acceptor, a minimal automaton that takes exactly its words. Composed
with a transducer that makes one edit, and with the acceptor again, it takes the pairs of
words that are one edit apart. Of the two halves of a word an edit leaves one alone, so
the pairs are enumerated for each state that a half leads to, over the words that pass it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.earlier_passages import text_parts
from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import LOWER_CASE, exact_hashes, word_spans

#: Words for which one acceptor is built.
STATE_WORDS = 2000
#: Different words that a task counts before it hands its counts on.
COUNTED_WORDS = 50_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes are part of a letter: A-Z, a-z, or U+00C0 to U+00FF, which UTF-8 writes as C3 and one more byte."""
    accent = data == 0xC3
    return LETTER[data] | accent | np.append(False, accent[:-1])


def counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of the texts and how often they occur, a batch for every COUNTED_WORDS different ones."""
    counts: dict[bytes, int] = {}

    def counted() -> pa.RecordBatch:
        rows = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return rows

    for _, data, offsets, _ in text_parts(batches, 0):
        data = LOWER_CASE[data]
        starts, ends = word_spans(letters(data), offsets)
        _, first, numbers = np.unique(exact_hashes(data, starts, ends), return_index=True, return_counts=True)
        text = data.tobytes()
        for start, end, n in zip(starts[first].tolist(), ends[first].tolist(), numbers.tolist(), strict=True):
            word = text[start:end]
            counts[word] = counts.get(word, 0) + n
        if len(counts) >= COUNTED_WORDS:
            yield counted()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n. Only A-Z are lower-cased; a null text has no words."""
    found = docs.select("text").mapInArrow(counted_words, "word binary, n long")
    return found.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimal automaton of sorted words; each word is known by its place among them."""

    def __init__(self, words: list[str]):
        self.steps: list[dict[str, tuple[int, int]]] = []  # by letter: the next state, and the words before those through it
        self.final: list[bool] = []
        self.sizes: list[tuple[int, int, int]] = []  # number of endings, and the lengths of the shortest and longest
        known: dict[tuple, int] = {}
        open_states: list[tuple[bool, list]] = [(False, [])]
        before = ""

        def close(depth: int) -> None:
            while len(open_states) > depth + 1:
                final, steps = open_states.pop()
                state = known.setdefault((final, tuple(steps)), len(self.steps))
                if state == len(self.steps):
                    self.add(final, steps)
                open_states[-1][1].append((before[len(open_states) - 1], state))

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            close(shared)
            open_states.extend((False, []) for _ in word[shared:])
            open_states[-1] = (True, open_states[-1][1])
            before = word
        close(0)
        self.add(*open_states[0])
        self.start = len(self.steps) - 1

    def add(self, final: bool, steps: list[tuple[str, int]]) -> None:
        total, lengths, found = int(final), [0] if final else [], {}
        for letter, state in steps:
            found[letter] = (state, total)
            number, shortest, longest = self.sizes[state]
            total += number
            lengths += shortest + 1, longest + 1
        self.steps.append(found)
        self.final.append(final)
        self.sizes.append((total, min(lengths, default=0), max(lengths, default=0)))

    def one_edit_pairs(self) -> set[tuple[int, int]]:
        """Places of all pairs of words that one replaced, added or missing letter tells apart."""
        same: dict[tuple[int, int], list[tuple[int, int]]] = {}
        edited: dict[int, list[tuple[int, int]]] = {}
        pairs, todo = set(), [(self.start, 0)]
        while todo:
            state, at = todo.pop()
            if state not in edited:
                edited[state] = self.edits(state, same)
            pairs.update((at + a, at + b) if a < b else (at + b, at + a) for a, b in edited[state])
            todo.extend((after, at + skipped) for after, skipped in self.steps[state].values())
        return pairs

    def edits(self, state: int, same: dict) -> list[tuple[int, int]]:
        """Pairs of endings of a state whose first letter is edited."""
        found, steps = [], list(self.steps[state].values())
        for i, (after, skipped) in enumerate(steps):
            found += [(skipped + a, b) for a, b in self.equal_endings(after, state, same)]
            for other, others in steps[:i]:
                found += [(skipped + a, others + b) for a, b in self.equal_endings(after, other, same)]
        return found

    def equal_endings(self, one: int, two: int, same: dict) -> list[tuple[int, int]]:
        """Places, among the endings of two states, of those that both have."""
        todo = [(one, two)]
        while todo:
            a, b = todo[-1]
            if (a, b) not in same:
                (_, low_a, high_a), (_, low_b, high_b) = self.sizes[a], self.sizes[b]
                shared = self.steps[a].keys() & self.steps[b].keys() if low_a <= high_b and low_b <= high_a else ()
                after = [(self.steps[a][letter], self.steps[b][letter]) for letter in shared]
                missing = [pair for (p, _), (q, _) in after if (pair := (p, q)) not in same]
                if missing:
                    todo += missing
                    continue
                same[a, b] = [(0, 0)] * (self.final[a] and self.final[b]) + [
                    (more_a + x, more_b + y) for (p, more_a), (q, more_b) in after for x, y in same[p, q]
                ]
            todo.pop()
        return same[one, two]


def halved(words: DataFrame) -> DataFrame:
    """Words that share a state, dealt out by the state that one or the other half of what is left of them leads to.

    ``short`` is the length of the shorter of two words, as far as it is left; the other
    has as many letters or one more. ``way`` tells which halves are known, ``known`` which they are.
    """
    half = F.floor(F.col("short") / 2).cast("int")
    length = F.length("rest")
    start = words.select("word", "n", F.concat("way", F.lit("a")).alias("way"), F.concat("known", F.substring("rest", F.lit(1), half)).alias("known"), F.substring("rest", half + 1, length).alias("rest"), (F.col("short") - half).alias("short"))
    left = length - (F.col("short") - half)
    end = words.select("word", "n", F.concat("way", F.lit("b")).alias("way"), F.concat("known", F.substring("rest", left + 1, length)).alias("known"), F.substring("rest", F.lit(1), left).alias("rest"), half.alias("short"))
    return start.unionByName(end)


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both orders: word, n, near, near_n."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for some in in_turn(rows):
            found = []
            for group in some:
                acceptor = Acceptor([row[2] for row in group])
                for a, b in acceptor.one_edit_pairs():
                    one, two = group[a][3:], group[b][3:]
                    found += (*one, *two), (*two, *one)
            if found:
                yield pa.record_batch([pa.array(column) for column in zip(*found, strict=True)], ["word", "n", "near", "near_n"])

    length = F.length("word")
    whole = [counts.select("word", "n", short.cast("string").alias("way"), F.lit("").alias("known"), F.col("word").alias("rest"), short.alias("short")) for short in (length, length - 1)]
    words = stored(halved(whole[0].unionByName(whole[1])), "word-states")
    small = []
    while True:
        sizes = words.groupBy("way", "known").agg(F.count("*").alias("words")).where("words > 1")
        words = stored(words.join(sizes, ["way", "known"]), "word-states")
        few = (F.col("words") <= STATE_WORDS) | (F.col("short") < 2)  # there are not many words of two letters
        small.append(words.where(few).drop("words"))
        words = words.where(~few).drop("words")
        if words.isEmpty():
            break
        words = stored(halved(words), "word-states")
    states = small[0]
    for more in small[1:]:
        states = states.unionByName(more)
    order = ["way", "known", "rest"]
    states = states.select(*order, "word", "n").repartition("way", "known").sortWithinPartitions(*order)
    return states.mapInArrow(compose, "word string, n long, near string, near_n long").dropDuplicates(["word", "near"])


def in_turn(rows: Iterable[tuple]) -> Iterator[list[list[tuple]]]:
    """Sorted rows grouped by their first two values, in lists of some thousand rows."""
    groups, size = [], 0
    for _, same in groupby(rows, key=itemgetter(0, 1)):
        groups.append(list(same))
        size += len(groups[-1])
        if size >= STATE_WORDS:
            yield groups
            groups, size = [], 0
    yield groups


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word, from counts of distinct words (word, n).

    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences take no part.
    Two words are near if one letter added, missing or replaced tells them apart. A
    word's form is its near word with the most occurrences (of several the first in code
    points), if it has at least ``ratio`` times the word's own; root is the last form when
    forms are followed from word to word. Returns word, form, root, n, n_near and form_n;
    a word without a form is its own root, with null form and form_n. A null word is left out.
    """
    words = stored(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", F.col("n").cast("long").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each form is at least ``ratio`` times as frequent as the word before it, so paths are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
