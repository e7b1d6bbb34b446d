"""Exact similarity join of documents by their word shingles.

Documents of equal shingle sets count as one. Two sets with a Jaccard similarity of
at least t share enough shingles that, in any common order, the first ones of both
meet. With frequent shingles last in that order, few others meet there. Sets whose
first shingles meet are partitioned into groups around a leader; a matrix of
shingles and groups, the union of the group's sets, bounds how much of a set each
other group can hold. Only groups above the bound are opened, and every link is
verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.components import components
from lakeledger.llm.storage import stored
from lakeledger.llm.text_arrays import list_array, shingle_hashes, text_bytes, text_slices, word_hashes
from lakeledger.session import small_batches

#: Counters of shingles by hash. They only set the order of shingles, so sharing one costs time, not links.
COUNTERS = 1 << 20
#: Parts in which tasks hand in their counters.
PARTS = 16
#: Shingles, most of them not among the first, for each task that searches for shared ones.
PART_SHINGLES = 2_000_000
#: A counter of two to this power, or well above the mean, is that of a frequent shingle.
FREQUENT = 20
#: Sets on either side, by size, that a set is compared with to tell whether a shared shingle can mean a similar one.
NEIGHBOURS = 8
#: Rounds in which sets meet leaders only, before the groups left are opened.
LEADER_ROUNDS = 2
#: Sets in one group.
GROUP_SETS = 1000
#: Shared shingles that are counted at once when the sets of a group are compared.
COMPARED = 300_000
#: Size of the filter for sets that can have a similar one.
FILTER_BYTES = 1 << 22
#: Stands for a null doc_id in joins.
NO_ID = -(2**63)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return list(shingle_hashes(*word_hashes(*text_bytes(column))))


def counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def shingle_ranks(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are, as a power of two: one byte each, for all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches, "text"):
            np.add.at(counts, counter(np.concatenate(shingle_sets(batch.column("text")))), 1)
        yield pa.record_batch([pa.array(np.arange(PARTS)), pa.array([part.tobytes() for part in np.split(counts.astype("<u4"), PARTS)])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([total.astype("<i8").tobytes() for total in sums.values()], pa.binary())], ["part", "counts"])

    kind = "part long, counts binary"
    sums = docs.select("text").mapInArrow(count, kind).repartition(PARTS, "part").mapInArrow(add, kind)
    totals = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for row in sums.collect():  # of a fixed size
        totals[row["part"]] = np.frombuffer(row["counts"], "<i8")
    return np.ceil(np.log2(1 + totals.reshape(-1))).astype(np.uint8)


def least_shared(size: Column | np.ndarray | int):
    """How many of their first shingles two sets share at least, by the size of the smaller one."""
    return 1 + (F.floor(size / 16).cast("int") if isinstance(size, Column) else size // 16)


def first_shingles(docs: DataFrame, ranks: np.ndarray, least: float) -> DataFrame:
    """For each document the size and hash of its shingle set, and the first of its shingles.

    Sets of a and b shingles with similarity t share at least t * max(a, b). Leaving out
    so many less k of each set's last shingles leaves k shared ones or more.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            keep = [len(s) - int(np.ceil(least * len(s) - 1e-9)) + least_shared(len(s)) for s in sets]
            firsts = [s[np.argsort(ranks[counter(s)], kind="stable")[:k]].view(np.int64) if len(s) else s.view(np.int64) for s, k in zip(sets, keep, strict=True)]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("copy"), pa.array(list(map(len, sets)), pa.int64()),
                pa.array(set_hashes(sets)), list_array(firsts, pa.int64()),
            ], ["doc_id", "copy", "n_shingles", "node", "first"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(
        first, "doc_id long, copy long, n_shingles long, node long, first array<long>"
    )


def first_seen(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which of the nodes occur for the first time; ``seen`` holds earlier ones and takes them in."""
    new = np.zeros(len(nodes), bool)
    distinct, places = np.unique(nodes, return_index=True)
    new[[place for node, place in zip(distinct.tolist(), places.tolist(), strict=True) if node not in seen]] = True
    seen.update(distinct.tolist())
    return new


def may_link(shingles: np.ndarray, sizes: np.ndarray, places: np.ndarray, least: float) -> np.ndarray:
    """Which rows, in order of shingle and size, have another one of their shingle whose set may be similar.

    Shingles have a common order, so what two sets have before a shared one can only meet
    there, and what they have after it too. Rows with too many others to compare all stay.
    """
    found, rest = np.zeros(len(shingles), bool), sizes - places
    for step in range(1, NEIGHBOURS + 2):
        near = shingles[step:] == shingles[:-step]
        if step <= NEIGHBOURS:
            most = np.minimum(places[step:], places[:-step]) + np.minimum(rest[step:], rest[:-step])
            near &= most >= np.ceil(least / (1 + least) * (sizes[step:] + sizes[:-step]) - 1e-6)
        found[step:] |= near
        found[:-step] |= near
    return found


def shared_firsts(sets: DataFrame, ranks: np.ndarray, least: float = 0.8) -> DataFrame:
    """(shingle, node, size, place) for first shingles that several different sets have, each once.

    Shingles that sets share by chance, at places or sizes that rule out similarity, are left out.

    Most shingles occur once, so they travel packed, a binary row for each batch and
    part. The most frequent ones are surely shared; they skip the search and are dealt
    by node, so that no part has to hold all rows of one. Of documents with equal sets
    each task sends one, and the search keeps one of those.
    """
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, -(-total // PART_SHINGLES))
    frequent = max(FREQUENT, int(np.log2(1 + total / COUNTERS)) + 4)
    kinds = {"shingle": "<i8", "node": "<i8", "size": "<i4", "place": "<i4"}
    packed_kind = "part long, sure boolean, " + ", ".join(f"{name} binary" for name in kinds)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(first_seen(batch.column("node").to_numpy(), sent)))
            first = batch.column("first")
            lengths = first.value_lengths().to_numpy()
            shingles = first.flatten().to_numpy()
            node, size = (np.repeat(batch.column(name).to_numpy(), lengths) for name in ("node", "n_shingles"))
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            sure = ranks[counter(shingles.view(np.uint64))] >= frequent
            part = 2 * (np.where(sure, node, shingles) % parts) + sure
            order = np.argsort(part, kind="stable")
            found, cuts = np.unique(part[order], return_index=True)
            columns = [[run.tobytes() for run in np.split(column[order].astype(kind), cuts[1:])] for column, kind in zip((shingles, node, size, place), kinds.values(), strict=True)]
            if len(found):
                yield pa.record_batch([pa.array(found // 2), pa.array(found % 2 == 1), *(pa.array(column, pa.binary()) for column in columns)], ["part", "sure", *kinds])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        seen: set[int] = set()
        for batch in batches:
            for sure, *packed in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                columns = [np.frombuffer(data, kind) for data, kind in zip(packed, kinds.values(), strict=True)]
                if sure:  # all such shingles of a node that a task sends are in one row
                    nodes = np.unique(columns[1])
                    new = np.isin(columns[1], nodes[first_seen(nodes, seen)])
                    yield pa.record_batch([column[new] for column in columns], list(kinds))
                else:
                    held.append(columns)
        if held:
            shingles, nodes, *rest = (np.concatenate(column) for column in zip(*held, strict=True))
            order = np.lexsort((nodes, shingles))
            shingles, nodes = shingles[order], nodes[order]
            like = shingles[1:] == shingles[:-1]
            new = np.append(True, ~like | (nodes[1:] != nodes[:-1]))
            shingles, nodes, sizes, places = shingles[new], nodes[new], *(column[order][new] for column in rest)
            order = np.lexsort((sizes, shingles))
            columns = [column[order] for column in (shingles, nodes, sizes, places)]
            linked = may_link(columns[0], *columns[2:], least)
            yield pa.record_batch([column[linked] for column in columns], list(kinds))

    packed = sets.where("n_shingles > 0").select("node", "n_shingles", "first").mapInArrow(pack, packed_kind)
    return packed.repartition(parts, "part").mapInArrow(search, "shingle long, node long, size int, place int")


def shared_rows(rows: DataFrame, label: str) -> DataFrame:
    """The rows whose shingle occurs under several values of ``label``."""
    several = rows.groupBy("shingle").agg(F.min(label).alias("_low"), F.max(label).alias("_high")).where("_low < _high")
    return rows.join(several.select("shingle"), "shingle", "left_semi")


def least_common(least: float, size_a: Column, size_b: Column) -> Column:
    """Shingles that sets of these sizes have in common at the similarity ``least``."""
    return F.ceil(least / (1 + least) * (size_a + size_b) - 1e-6)


def close_enough(shared: DataFrame, least: float) -> DataFrame:
    """Of rows (a, b, size_a, size_b, at_a, at_b), one for each shared first shingle and its places, the pairs that may be similar.

    Up to the last shared one the common shingles of both sets are known; beyond it
    there are at most as many as the smaller rest.
    """
    pairs = shared.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("shared"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
    most = F.col("shared") + F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) - 1
    enough = (F.col("shared") >= least_shared(F.least("size_a", "size_b"))) & (most >= least_common(least, F.col("size_a"), F.col("size_b")))
    return pairs.where(enough).select("a", "b")


def set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set, by which equal ones are known."""
    return np.array([int(np.bitwise_xor.reduce(s * s)) ^ int(s.sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)


def marked(nodes: DataFrame) -> np.ndarray:
    """A bit for each of the nodes, by its hash: a filter of fixed size that lets others through only by chance."""
    bit = F.col("node").bitwiseAND(8 * FILTER_BYTES - 1)
    parts = nodes.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(2**15 - 1)).alias("bits"))
    out = np.zeros((FILTER_BYTES // 2**12, 2**12), np.uint8)
    for row in parts.collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def whole_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """All shingles of the sets whose hashes are in ``nodes``: node, shingles.

    Sets are built again where the texts lie, and only those that pass the filter travel.
    """
    bits = marked(nodes)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            found = set_hashes(sets)
            bit = found & (8 * FILTER_BYTES - 1)
            wanted = np.flatnonzero((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
            wanted = wanted[first_seen(found[wanted], sent)]
            yield pa.record_batch([pa.array(found[wanted]), list_array([sets[i].view(np.int64) for i in wanted.tolist()], pa.int64())], ["node", "shingles"])

    found = docs.select("text").mapInArrow(whole, "node long, shingles array<long>")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def verified(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of set hashes whose whole sets have the similarity."""
    both = pairs.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common >= least * (F.size("of_a") + F.size("of_b") - common) - 1e-9).select("a", "b")


def leader_pairs(rows: DataFrame, number: int, least: float) -> DataFrame:
    """Each set with the leaders of its shingles.

    At first the leader is the set with the fewest first shingles of its own, the one
    most like all others; later it is any, another for each ``number``.
    """
    rank = F.xxhash64("node", F.lit(number)).cast("double") if number else F.col("alone")
    leader = F.min(F.struct(rank, "node", "size", "place", "component")).alias("leader")
    led = rows.join(rows.groupBy("shingle").agg(leader), "shingle").where("component != leader.component")
    shared = led.select(
        F.col("node").alias("a"), F.col("leader.node").alias("b"), F.col("size").alias("size_a"), F.col("leader.size").alias("size_b"),
        F.col("place").alias("at_a"), F.col("leader.place").alias("at_b"),
    )
    return close_enough(shared, least)


def grouped_sets(rows: DataFrame) -> DataFrame:
    """Each set once, with its shared first shingles and its group: group, node, size, component, firsts.

    A set joins the group of the smallest leader among those of its shingles, so sets with
    shingles in common gather in one. Groups of more than GROUP_SETS sets are split.
    """
    leaders = rows.groupBy("shingle").agg(F.min("node").alias("leader"))
    firsts = F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("firsts")
    sets = rows.join(leaders, "shingle").groupBy("node", "size", "component").agg(F.min("leader").alias("leader"), firsts)
    sets = stored(sets, "leaders")
    large = sets.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_SETS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    return sets.join(large, "leader", "left").select(F.xxhash64("leader", part).alias("group"), "node", "size", "component", "firsts")


def qualifying_groups(sets: DataFrame, least: float) -> DataFrame:
    """The other groups that can hold a set similar to one: node, group.

    The matrix has a row for each group and shingle, the union of the group's sets. A set
    shares some k of its first shingles with every similar set; if too many others that no
    member has come before the k-th of those that a member has, the group stays closed. Of
    two groups only the one with the higher number is visited.
    """
    rows = sets.select("group", "node", "size", "component", F.inline("firsts"))
    matrix = rows.groupBy("shingle", F.col("group").alias("other")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    foreign = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    near = (F.col("smallest") * least <= F.col("size")) & (F.col("largest") >= least * F.col("size"))
    held = rows.join(matrix, "shingle").where((F.col("group") < F.col("other")) & foreign & near)
    overlap = held.groupBy("node", "size", F.col("other").alias("group")).agg(F.sort_array(F.collect_list("place")).alias("places"), F.min("smallest").alias("smallest"))
    k = least_shared(F.floor(least * F.col("size")))
    missing = F.try_element_at("places", k) - k + 1
    return overlap.where(F.col("size") - missing >= least_common(least, F.col("size"), F.greatest("smallest", least * F.col("size")))).select("node", "group")


def close_sets(members: list[tuple], visitors: list[tuple], least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of set hashes that may be similar: of a member of a group and a visitor or, without visitors, of two members.

    Each set is (node, size, component, places, shingles). The members' shingles are an
    index in which those of all sets are looked up, some at a time.
    """
    sets = members + visitors
    nodes, sizes, labels = (np.array([row[i] for row in sets], np.int64) for i in range(3))
    lengths = np.array([len(row[3]) for row in sets])
    owner, places, shingles = np.repeat(np.arange(len(sets)), lengths), np.concatenate([row[3] for row in sets]), np.concatenate([row[4] for row in sets])
    held = int(lengths[: len(members)].sum())
    order = np.argsort(shingles[:held], kind="stable")
    index = shingles[:held][order]
    first, last = np.searchsorted(index, shingles, "left"), np.searchsorted(index, shingles, "right")
    found = np.cumsum(last - first)
    start = len(members) if visitors else 0
    while start < len(sets):  # whole sets, as many as have some million shingles in common with members
        begin = int(lengths[:start].sum())
        before = int(found[begin - 1]) if begin else 0
        end = int(np.searchsorted(found, before + COMPARED, "right"))
        stop = max(start + 1, int(owner[end]) if end < len(owner) else len(sets))
        rows = np.arange(begin, begin + int(lengths[start:stop].sum()))
        start = stop
        counts = (last - first)[rows]
        at = np.repeat(rows, counts)
        there = order[np.repeat(first[rows] - np.cumsum(counts) + counts, counts) + np.arange(len(at))]
        a, b = owner[at], owner[there]
        apart = (a > b) & (labels[a] != labels[b])
        pair, at, there = (a * len(members) + b)[apart], at[apart], there[apart]
        by_pair = np.argsort(pair, kind="stable")  # places go up within a pair
        pair = pair[by_pair]
        ends = np.flatnonzero(np.append(pair[1:] != pair[:-1], True)[: len(pair)])
        shared = np.diff(np.append(-1, ends))
        at, there = at[by_pair][ends], there[by_pair][ends]
        a, b = owner[at], owner[there]
        most = shared + np.minimum(sizes[a] - places[at], sizes[b] - places[there]) - 1
        enough = (shared >= least_shared(np.minimum(sizes[a], sizes[b]))) & (most >= np.ceil(least / (1 + least) * (sizes[a] + sizes[b]) - 1e-6))
        yield nodes[a[enough]], nodes[b[enough]]


def opened_pairs(rows: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that may be similar, from comparing each set with its own group and with those opened for it.

    A set travels whole, once to each such group, and shingles are compared there.
    """
    sets = stored(grouped_sets(rows), "grouped-sets")
    own = sets.select("group", F.lit(False).alias("visits"), "node", "size", "component", "firsts")
    visits = qualifying_groups(sets, least).join(sets.drop("group"), "node").select("group", F.lit(True).alias("visits"), "node", "size", "component", "firsts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby((row for batch in batches for row in unpacked(batch)), key=itemgetter(0)):
            members: list[tuple] = []
            for visiting, rows in groupby(group, key=itemgetter(1)):  # members come first
                sets = (row[2:] for row in rows)
                if visiting:
                    blocks = iter(lambda: list(islice(sets, GROUP_SETS)), [])
                else:
                    members, blocks = list(sets), [[]]
                for visitors in blocks:
                    for a, b in close_sets(members, visitors, least):
                        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    packed = own.unionByName(visits).repartition("group").sortWithinPartitions("group", "visits")
    return packed.mapInArrow(compare, "a long, b long")


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple]:
    firsts = batch.column("firsts")
    ends = np.cumsum(firsts.value_lengths().to_numpy())
    places, shingles = (np.split(firsts.flatten().field(name).to_numpy(), ends[:-1]) for name in ("place", "shingle"))
    return zip(*(column.to_pylist() for column in batch.columns[:5]), places, shingles, strict=True)


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """For each document its n_shingles and component_id, the smallest doc_id that links reach.

    Two documents link if the Jaccard similarity of their sets of five-word shingles is
    ``least`` or more. A text of fewer words is one shingle; without words, or null, it
    has none and links with nothing. Rows of one doc_id are documents of their own; a
    null doc_id is no component_id, unless its component has no other. ``copy``, a hash of
    the text, tells such rows apart; ``component`` names components apart from doc_ids and
    is null for a text without words. Only components are returned: links between
    documents that others connect already are not all searched for, so none are counted.
    """
    small_batches(docs.sparkSession)
    ranks = shingle_ranks(docs)
    sets = stored(first_shingles(docs, ranks, least), "first-shingles")
    rows = stored(shared_firsts(sets, ranks, least), "shared-shingles")
    able = rows.groupBy("node", "size").agg(F.count("*").alias("shared")).where(F.col("shared") >= least_shared(F.floor(least * F.col("size"))))
    firsts = F.col("size") - F.ceil(least * F.col("size") - 1e-9) + least_shared(F.col("size"))
    able = stored(able.select("node", ((firsts - F.col("shared")) / F.col("size")).alias("alone")), "able-sets")
    shingles = stored(whole_sets(able.select("node"), docs), "whole-sets")
    rows = rows.join(able, "node").withColumn("component", F.col("node"))

    links = None
    for number in range(LEADER_ROUNDS + 1):
        last = number == LEADER_ROUNDS
        pairs = opened_pairs(rows, least) if last else leader_pairs(rows, number, least)
        new = stored(verified(pairs, shingles, least), "similar-pairs")
        links = new if links is None else links.unionByName(new)
        labels = components(links)
        if not last:
            named = rows.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
            rows = stored(shared_rows(named, "component"), "shared-shingles")
    documents = sets.select("doc_id", "copy", "n_shingles", "node").join(labels, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    )
    least_ids = documents.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return documents.join(least_ids, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component", "copy",
    )


def one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without their near copies: of each component the one with the smallest doc_id stays.

    Texts without words all stay, but of rows that repeat both doc_id and text one does.
    """
    found = similar_documents(docs, least).withColumn("id", F.coalesce("doc_id", F.lit(NO_ID)))
    first = F.min(F.struct(F.col("doc_id").isNull(), "id", "copy")).alias("first")
    linked = found.where("component is not null").groupBy("component").agg(first).select("first.id", "first.copy")
    kept = linked.unionByName(found.where("component is null").select("id", "copy"))
    keyed = docs.withColumns({"id": F.coalesce("doc_id", F.lit(NO_ID)), "copy": F.xxhash64("text")})
    return keyed.join(kept, ["id", "copy"], "left_semi").dropDuplicates(["id", "copy"]).drop("id", "copy")
