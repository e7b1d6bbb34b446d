"""Spelling variants against all pairs of words compared one by one. All words are made up."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from lakeledger.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def direct(counts, letters=6, least=5):
    words = {word: n for word, n in counts.items() if word and len(word) >= letters and n >= least}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 5 * words[word]}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, len(near[word]), words.get(form.get(word))


def found(spark, counts, **options):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return [tuple(row) for row in spelling.spelling_variants(rows, **options).collect()]


def test_words_are_counted_in_little_memory():
    words = ["".join(random.Random(i).choices("abcdefghij", k=9)) for i in range(400_000)]
    batch = pa.record_batch([pa.array([" ".join(words[i : i + 500]) for i in range(0, len(words), 500)])], ["text"])
    tracemalloc.start()
    total = sum(sum(found.column("n").to_pylist()) for found in spelling.counted_words([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == len(words) and peak < 50e6


@pytest.fixture(scope="module")
def counts():
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(900)}
    words |= {"a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1499, "chains", "chain", "chainsz", "chainsyz", "lonely-word"}
    out = {word: 5 ** pick.randint(0, 6) for word in sorted(words)} | {None: 9, "": 9, "chains": 5000, "chainsz": 500, "chainsyz": 50}
    return out


@pytest.mark.parametrize("words", [2000, 7])
def test_all_pairs(spark, counts, monkeypatch, words):
    """With few words to an acceptor, states are divided again and again."""
    monkeypatch.setattr(spelling, "STATE_WORDS", words)
    assert sorted(found(spark, counts), key=str) == sorted(direct(counts), key=str)


def test_short_words(spark):
    counts = {word: i + 1 for i, word in enumerate(["a", "b", "ab", "ba", "abc", "é", "aa", "aaa"])}
    assert sorted(found(spark, counts, min_letters=1, min_count=1), key=str) == sorted(direct(counts, 1, 1), key=str)


def test_acceptor_knows_words_by_place():
    words = sorted({"", "a", "ab", "b", "bab", "bb", "cab", "cb"})
    pairs = spelling.Acceptor(words).one_edit_pairs()
    assert pairs == {(i, j) for j, b in enumerate(words) for i, a in enumerate(words[:j]) if one_edit(a, b)}


def test_word_counts(spark):
    texts = ["Éa éa ÉA aB-Ab 3ab4ab", "abĀab ×÷", None, "", "x" * 700 + " " + "X" * 700, "ab　ab’ab"]
    expected = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda letter: letter[0].lower(), word)
            expected[word] = expected.get(word, 0) + 1
    rows = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    assert {row.word: row.n for row in spelling.word_counts(rows).collect()} == expected


def test_no_words(spark):
    assert found(spark, {}) == []
    assert spelling.word_counts(spark.createDataFrame([], "text string")).count() == 0
