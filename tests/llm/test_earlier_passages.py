"""Removal of passages that earlier documents hold, against all windows compared one by one. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import earlier_passages
from lakeledger.llm.earlier_passages import without_earlier_passages

SIZE = 20


def made(seed, words):
    return " ".join(random.Random(seed).choices(["ka", "lo", "Mi", "tén", "ur", "x,", "ba", "fis"], k=words))


def direct(rows, size=SIZE):
    split = [(number if number is not None else 2**63 - 1, (text or "").encode().split()) for number, text in rows]
    first = {}
    for number, words in split:
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, number), number)
    for (given, _), (number, words) in zip(rows, split):
        kept = [True] * len(words)
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] < number:
                kept[i : i + size] = [False] * size
        yield given, b" ".join(word for word, keep in zip(words, kept) if keep).decode(), len(words), kept.count(False)


def found(spark, rows, size=SIZE):
    docs = spark.createDataFrame([(*row, 1, "x", "y") for row in rows], "doc_id long, text string, id int, copy string, spans string")
    return [tuple(row) for row in without_earlier_passages(docs, size).collect()]


def by_text(rows):
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def rows():
    passage, line = made(1, 45), made(2, SIZE - 4)
    out = [(i, f"{made(10 + i, 30 + i)} {passage[: 60 + 9 * i]} {made(90 + i, 25)}\t\n{line}  {made(200 + i, 12)}") for i in range(30)]
    whole = made(3, 80)
    out += [(40, whole), (41, whole), (41, whole), (42, whole + " " + whole), (None, whole), (None, made(4, 60)), (39, "  " + whole.upper()), (43, " a" * 300), (44, "a " * 900)]
    return out + [(45, None), (46, ""), (47, " \n"), (48, "one"), (49, made(5, SIZE)), (50, made(5, SIZE)), (51, made(5, SIZE - 1)), (52, "b" * 3000), (53, passage.replace(" ", "\x0b"))]


def test_all_windows(spark, rows):
    assert by_text(found(spark, rows)) == by_text(direct(rows))


def test_anchors_with_many_stretches(spark, rows, monkeypatch):
    monkeypatch.setattr(earlier_passages, "SHARD_STRETCHES", 1)
    assert by_text(found(spark, rows)) == by_text(direct(rows))


def test_very_long_text_is_cut(spark):
    """A text above the size that is handled at once."""
    long = made(6, 1_300_000)
    words = long.split(" ")
    assert len(long) > 2 * earlier_passages.SLICE_BYTES
    passage = " ".join(words[700_000:700_100])
    kept = {row[0]: row for row in found(spark, [(1, passage), (2, long), (3, " ".join(words[-60:]))], 50)}
    assert kept[1][1] == passage and kept[3][1:] == ("", 60, 60)
    assert kept[2] == (2, " ".join(words[:700_000] + words[700_100:]), 1_300_000, 100)


def test_no_documents_and_no_text(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, None)]) == [(1, "", 0, 0)]


def test_one_word_windows(spark):
    rows = [(1, "a b"), (2, "b c b"), (3, "C a")]
    assert by_text(found(spark, rows, 1)) == by_text(direct(rows, 1))


def test_result_keeps_the_type_of_ids(spark):
    docs = spark.range(2).select(F.col("id").cast("int").alias("doc_id"), F.lit("a b").alias("text"))
    assert dict(without_earlier_passages(docs).dtypes)["doc_id"] == "int"
