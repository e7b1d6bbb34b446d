"""The hash tree over records against one built node by node. All records are made up."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeledger.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
KIND = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, root string"


def digest(*values):
    return sha256("".join(values).encode()).hexdigest()


def leaf(record):
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in record))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def direct(rows):
    """doc_id, source, leaf, subroot, root, proof_sha256, folded_root and verified of (record, received text)."""
    sources = defaultdict(list)
    for record, received in rows:
        sources[record[1]].append((record, received))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        sources[name].sort(key=lambda row: (row[0][0] is not None, row[0][0] or 0, leaf(row[0])))
    trees = [tree([leaf(record) for record, _ in sources[name]]) for name in names]
    top = tree([levels[-1][0] for levels in trees])
    for at, (name, levels) in enumerate(zip(names, trees)):
        for place, (record, received) in enumerate(sources[name]):
            node, siblings = leaf((*record[:4], received)), []
            for above, i in ((levels, place), (top, at)):
                for level in above[:-1]:
                    run, own = level[i // 16 * 16 : i // 16 * 16 + 16], i % 16
                    siblings += run[:own] + run[own + 1 :]
                    node, i = digest(*run[:own], node, *run[own + 1 :]), i // 16
            yield record[0], name, levels[0][place], levels[-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0]


def checked(spark, rows):
    docs = spark.createDataFrame([(*record, received, 1, "x") for record, received in rows], KIND)
    return [tuple(row) for row in manifest.checked_manifest(docs, {"text": "received"}).collect()]


def by_text(rows):
    return sorted(rows, key=str)


def test_odd_records(spark):
    rows = [
        ((2, "b", "en", 3, "Abc"), "abc"), ((1, "b", None, None, None), None), ((7, None, "en", 0, ""), ""), ((7, "", "en", 0, ""), None),
        ((None, "b", "en", 1, "é"), "é"), ((3, "é", "en", 1, "x"), "x"), ((3, "é", "en", 1, "x"), "x"), ((3, "é", "en", 1, "y"), "y"), ((4, "c", "-", 1, "-"), "-"),
    ]
    assert by_text(checked(spark, rows)) == by_text(direct(rows))


@pytest.mark.parametrize("size", [1, 16, 17, 4097])
def test_trees_of_several_sizes(spark, size):
    """Beyond 4096 records a source has several superblocks."""
    rows = [((i, "large", "en", i, f"text {i}"), f"text {i}" if i % 5 else "changed") for i in range(size)]
    rows += [((i, f"site{i}", "en", i, "one"), "one") for i in range(20)]
    found = checked(spark, rows)
    assert by_text(found) == by_text(direct(rows))
    assert sum(not row[-1] for row in found) == -(-size // 5)


def test_no_records(spark):
    assert checked(spark, []) == []


def test_without_received_values_all_is_verified(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), F.lit("t").alias("text"))
    assert manifest.checked_manifest(docs).where("verified").count() == 40
