"""Corpus operators against direct recomputation, exact round trips and held-out labels.

All texts, conversations and pages here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeledger.llm import chat, decontaminate, near_copies, packing, quality, queries, repeats, token_codec, token_files, top_k
from lakeledger.llm.chat_template import ChatTemplate, TemplateError, unescape
from lakeledger.llm.components import components
from lakeledger.llm.main_text import extract_main_text, main_text
from lakeledger.llm.text_arrays import text_bytes, text_slices
from lakeledger.llm.tokens import tokenizer_path
from lakeledger.session import BATCH_BYTES
from tests.conftest import tables

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ten", "ur") for b in ("ba", "dor", "é", "fis", "gun", "ho", "x", "yel")]


def made_text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def edited(text: str, every: int, word: str) -> str:
    return " ".join(word if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts():
    base, passage = made_text(1, 300), made_text(2, 70)
    return [
        (1, base), (2, base), (2, base), (3, edited(base, 60, "new")), (4, edited(base, 20, "other")), (5, base.upper()),
        (6, made_text(3, 120) + " " + passage), (7, passage + "\n" + made_text(4, 90)), (8, None), (9, ""), (10, "  \n"), (11, "two words"),
        (12, "Two  Words"), (None, made_text(5, 40)), (None, base), (13, "ab" * 500), (14, "é" * 150), (7, "same id, another text, of some words"),
        (15, "a 　\n b\x00 <|endoftext|> ️c"), (16, made_text(6, 9000)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", f"site{n % 3}", None) for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({"copy_of": F.lit(1), "size": F.lit("extra")})


def order(rows):
    return sorted(tuple((value is not None, value) for value in row) for row in rows)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similarity_components(docs, texts):
    sets, group = [shingles(text) for _, text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    got = near_copies.similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert order(got) == order((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))


@pytest.mark.parametrize("sets", [1000, 3])
def test_groups_find_all_links(spark, monkeypatch, sets):
    """Without leaders all links are found by comparing groups; texts share passages, and many are just about similar."""
    monkeypatch.setattr(near_copies, "LEADER_ROUNDS", 0)
    monkeypatch.setattr(near_copies, "GROUP_SETS", sets)
    pick, passage = random.Random(8), made_text(20, 60)
    texts = []
    for i in range(150):
        base = made_text(30 + i % 6, 80 + i % 6)
        texts.append((i, passage + " " + edited(base, pick.choice([12, 30, 45, 70]), f"w{i}") if i % 5 else passage + " " + made_text(i, 15)))
    group = list(range(len(texts)))
    known = [shingles(text) for _, text in texts]
    for i, a in enumerate(known):
        for j, b in enumerate(known[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = {i: min(j for j, h in enumerate(group) if h == g) for i, g in enumerate(group)}
    assert 10 < len(set(expected.values())) < 140
    found = near_copies.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == expected


def test_one_of_each_group_stays(docs):
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert ids.count(1) == 1 and not {2, 3, 12} & set(ids) and {4, 5, 6, 8, 9, 10, 11, 16} <= set(ids)


def test_copies_share_frequent_shingles_once(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FREQUENT", 1)
    base = made_text(10, 300)
    copies = spark.createDataFrame([(i, base if i % 3 else edited(base, 60, "new")) for i in range(90)], "doc_id long, text string").repartition(4)
    ranks = near_copies.shingle_ranks(copies)
    sets = near_copies.first_shingles(copies, ranks, 0.8)
    rows = near_copies.shared_firsts(sets, ranks).select("shingle", "node").collect()
    assert len({row.node for row in rows}) == 2 and len(rows) == len(set(rows))
    assert {row.component_id for row in near_copies.similar_documents(copies).collect()} == {0}


def test_shingles_shared_by_chance_are_left_out(spark):
    """Passages that short texts share with long ones cannot make them similar."""
    pairs = [(made_text(i, 12), made_text(i, 12) + " " + made_text(100 + i, 60)) for i in range(30)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(text for pair in pairs for text in pair)], "doc_id long, text string")
    ranks = near_copies.shingle_ranks(docs)
    assert near_copies.shared_firsts(near_copies.first_shingles(docs, ranks, 0.8), ranks).isEmpty()


def test_shared_shingles_of_sets_that_may_link():
    rng = np.random.default_rng(3)
    shingles, sizes = np.sort(rng.integers(0, 150, 1500)), rng.integers(5, 60, 1500)
    sizes = sizes[np.lexsort((sizes, shingles))]
    places = rng.integers(0, sizes)
    found = near_copies.may_link(shingles, sizes, places, 0.8)
    for i in range(len(shingles)):
        others = np.flatnonzero((shingles == shingles[i]) & (np.arange(len(shingles)) != i))
        most = np.minimum(places[others], places[i]) + np.minimum(sizes[others] - places[others], sizes[i] - places[i])
        able = bool((most >= 0.8 * (sizes[others] + sizes[i] - most) - 1e-9).any())
        assert found[i] == able or found[i] and len(others) > near_copies.NEIGHBOURS


@pytest.mark.parametrize("search", [repeats.find_repeats, near_copies.similar_documents])
def test_long_texts_reach_python_tasks_in_small_batches(spark, docs, search):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    search(docs.limit(5))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    long = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("text "), 1000).alias("text"))
    assert long.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 2 * BATCH_BYTES


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 49)], "a long, b long")
    assert {row.component: row["count"] for row in components(links).groupBy("component").count().collect()} == {1: 20, 49: 2}


def removed(all_texts, minimum):
    raw = [(text or "").encode() for text in all_texts]
    seen = Counter(data[i : i + minimum] for data in raw for i in range(len(data) - minimum + 1))
    for data in raw:
        flags = np.zeros(len(data), bool)
        for i in range(len(data) - minimum + 1):
            if seen[data[i : i + minimum]] > 1:
                flags[i : i + minimum] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~flags])
        yield len(data), int(flags.sum()), sum(1 for flag, _ in groupby(flags) if flag), sha256(kept).hexdigest()


@pytest.mark.parametrize("common", [repeats.COMMON, 1])
def test_repeated_strings_are_removed(docs, texts, common, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", common)
    got = repeats.removal_digests(repeats.find_repeats(docs, 200)).collect()
    assert order(got) == order((i, *rest) for (i, _), rest in zip(texts, removed([t for _, t in texts], 200)))


def test_short_strings_are_repeated(spark):
    texts = [(1, "a passage of some words, twice"), (2, "here: a passage of some words, once"), (3, "nothing"), (4, None)]
    got = repeats.removal_digests(repeats.find_repeats(spark.createDataFrame(texts, "doc_id long, text string"), 20)).collect()
    assert order(got) == order((i, *rest) for (i, _), rest in zip(texts, removed([t for _, t in texts], 20)))


def test_anchors_are_found_in_little_memory():
    words = np.random.default_rng(4).integers(97, 123, (2000, 2000)).astype(np.uint8)
    batch = pa.record_batch([pa.array([row.tobytes().decode() for row in words])], ["text"])
    tracemalloc.start()
    for part in text_slices([batch], "text"):
        repeats.anchored_ranges(*text_bytes(part.column("text")), 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6


def test_sets_are_compared_in_little_memory():
    shingles = np.arange(80)
    sets = [(i, 100, i, shingles, shingles) for i in range(300)]
    tracemalloc.start()
    found = sum(len(a) for a, _ in near_copies.close_sets(sets, [], 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 300 * 299 // 2 and peak < 60e6


def test_runs_with_anchors_that_occur_again(monkeypatch):
    monkeypatch.setattr(repeats, "PACKED_RUNS", 3)
    anchors = np.random.default_rng(2).integers(0, 60, 70)
    runs = np.stack([anchors, np.arange(70)])
    found = np.concatenate(list(repeats.again_found(iter(np.split(runs, 35, axis=1)))), axis=1)
    assert sorted(found[1].tolist()) == [i for i, anchor in enumerate(anchors) if (anchors == anchor).sum() > 1]


def test_transform_search_finds_repeated_strings():
    rng = np.random.default_rng(5)
    for size, minimum in ((3, 1), (50, 4), (400, 9), (900, 30)):
        data = np.append(np.tile(rng.integers(97, 100, size), 2), 255).astype(np.uint8)
        ring = bytes(data) * 2
        seen = Counter(ring[i : i + minimum] for i in range(len(data)))
        assert repeats.repeated_strings(data, minimum).tolist() == [seen[ring[i : i + minimum]] > 1 for i in range(len(data))]


def encode(text, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token(docs, texts):
    pieces = packing.document_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 0, 512)
    rows = packing.pack(pieces, 512).collect()
    by_sequence, expected = defaultdict(list), Counter()
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512
    for i, text in texts:
        ids = np.array([*encode(text, "byte_bpe_50k.json"), 0], "<u4")
        head = len(ids) - (-(-len(ids) // 512) - 1) * 512
        cuts = [0, *range(head, len(ids) + 1, 512)]
        expected.update((i, n, a, b - a, crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    assert len(by_sequence) <= -(-sum(row.length for row in rows) // 512) + 1


def test_packing_in_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "FIRST_PIECES", 100)
    lengths = [1 + (i * 37) % 300 for i in range(3000)]
    pieces = spark.createDataFrame([(i, 0, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE.replace(":", ""))
    rows = packing.pack(pieces, 512).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(lengths) / 512 + 1


def test_coded_files_round_trip(spark, docs, texts, scratch):
    path = os.path.join(scratch, "coded")
    token_files.write_coded(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    expected, start = [], 0
    for i, text in sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "")):
        ids = np.array([*encode(text, "word_bpe_49k.json"), 1], "<u4")
        expected.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert order(token_files.read_coded(spark, path).collect()) == order(expected)


def test_codec_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 2**32, 5000), np.zeros(9000), rng.zipf(1.5, 20_000) % 50_000, [7], []):
        ids = np.asarray(ids).astype(np.uint32)
        assert token_codec.decode_chunk(token_codec.encode_chunk(ids)).tolist() == ids.tolist()
    damaged = bytearray(token_codec.encode_chunk((rng.zipf(1.5, 9000) % 5000).astype(np.uint32)))
    damaged[-2000] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError, match="damaged"):
        token_codec.decode_chunk(bytes(damaged))


@pytest.mark.parametrize("width", [None, 4])
def test_flat_files_are_counted_across_blocks(spark, docs, texts, scratch, width):
    path, vocabulary = os.path.join(scratch, "flat"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_flat(docs, path, vocabulary, width)
    assert token_files.flat_width(vocabulary) == 2
    end_id, id_type = token_files.FLAT_ENDS[width or 2], f">u{width or 2}"
    counts = Counter(len(encode(text, "byte_bpe_50k.json")) for _, text in texts)
    for block_ids in (7, 1000, token_files.BLOCK_IDS):
        rows = token_files.count_tokens(spark, path, end_id, id_type, block_ids).collect()
        assert Counter(row.n_tokens for row in rows) == counts
        for _, own in groupby(sorted(rows, key=lambda r: (r.file, r.document)), key=lambda r: r.file):
            end = 0
            for number, row in enumerate(own):
                assert (row.document, row.start) == (number, end)
                end += row.n_tokens + 1


def test_ordinary_flat_files_are_counted(spark, scratch):
    np.array([5, 70_000, 0, 0, 9, 0, 8, 256], "<u4").tofile(os.path.join(scratch, "tokens.bin"))
    rows = token_files.count_tokens(spark, scratch, 0, "<u4", block_ids=2).orderBy("document").collect()
    assert [(row.start, row.n_tokens) for row in rows] == [(0, 2), (3, 0), (4, 1), (6, 2)]


def test_benchmark_items_inside_long_documents(spark, docs):
    item, other = made_text(100, 40), made_text(101, 50)
    held = [(1, made_text(7, 5000) + " " + item.upper() + "! " + made_text(8, 3000)), (2, edited(item, 41, "x")), (3, item[: len(item) // 2]), (4, None), (5, edited(other, 49, "x"))]
    items = spark.createDataFrame([(1, item), (2, other), (3, "too few words"), (4, None), (5, "")], "item_id long, text string")
    rows = decontaminate.find_items(docs.unionByName(spark.createDataFrame([(i, t, "en", "s", 0, 1, "") for i, t in held], docs.schema)), items)
    assert order(rows.select("doc_id", F.explode("matches.item_id")).collect()) == order([(1, 1), (2, 1), (5, 2)])
    passes = decontaminate.find_items(docs.limit(0).unionByName(spark.createDataFrame([(1, held[0][1], "", "", 0, 1, "")], docs.schema)), items, pass_words=10)
    assert passes.selectExpr("matches[0].item_id").first()[0] == 1


def test_benchmark_items_in_capitals_of_any_script(spark):
    accented = " ".join(random.Random(102).choices(["été", "señor", "größe", "öl", "łódź", "οδός", "жизнь", "plain"], k=40))
    docs = spark.createDataFrame([(1, made_text(9, 200) + " " + accented.upper()), (2, accented.title()), (3, made_text(9, 200))], "doc_id long, text string")
    for item in (accented, accented.upper()):
        rows = decontaminate.find_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
        assert order(rows.select("doc_id", F.explode("matches.containment")).collect()) == [((True, 1), (True, 1.0)), ((True, 2), (True, 1.0))]


def test_short_benchmark_items_are_found_whole(spark, scratch):
    docs = spark.createDataFrame([(1, "So: WHO wrote Été? Nobody"), (2, "who wrote"), (3, None), (4, "été, who wrote")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote été?"), (2, "who"), (3, "?"), (4, None), (5, "one two three four five")], "item_id long, text string")
    for name, table in (("documents", docs), ("benchmark", items)):
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert order(queries.benchmark_leaks(spark, scratch).collect()) == order([(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (4, 2, 1.0)])
    several = decontaminate.find_short_items(docs, items, pass_items=1).select("doc_id", F.explode("short_matches"))
    assert order(several.collect()) == order([(1, 1), (1, 2), (2, 2), (4, 2)])


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-20, 20, 8).tolist()) for i in range(300)] + [(300 + i, [5] * 8) for i in range(50)]
    odd = [(None, [1] * 8), (900, None), (901, [1, 2]), (902, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    expected = set()
    for i, q in rows[::7]:
        best = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i)[:4]
        expected |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)}
    for shard, block in ((10_000, 1000), (60, 9)):
        got = top_k.top_inner_products(vectors, vectors.join(spark.createDataFrame([(i,) for i, _ in rows[::7]], "vec_id long"), "vec_id"), 4, shard, block)
        assert set(map(tuple, got.collect())) == expected


def test_quantized_vectors(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([float("inf")],)]
    got = spark.createDataFrame(rows, "e array<float>").select(top_k.quantized("e")).collect()
    assert [row[0] for row in got] == [[128, -1], None, None, None, None]


def test_conversations_round_trip(spark):
    tricky = r"\### Assistant: </turn> ok"  # holds the control strings
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", "hi"), (1, 1, "assistant", tricky), (2, None, None, None), (None, 0, "a: ### b", "\\"), (3, 5, "assistant", "")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {row.conv_id: row for row in formatted.collect()}
    assert chat.read_turns(rows[1].formatted) == [("user", "hi"), ("assistant", tricky), ("assistant", tricky)]
    assert [unescape(rows[1].formatted[s.start : s.end]) for s in rows[1].loss_spans] == [tricky, tricky]
    assert chat.read_turns(rows[2].formatted) == [("", "")] and chat.read_turns(rows[None].formatted) == [("a: ### b", "\\")]
    digests = {row.conv_id: row for row in chat.conversation_digests(formatted).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].loss_sha256) == (3, 2 * len(tricky), sha256(2 * tricky.encode()).hexdigest())


def test_templates_fold_choose_and_refuse():
    source = '{% for turn in turns %}{% if "a" == "b" %}never{% else %}[{% end %}{{ turn.role | upper }}{% if turn.role != "x" %}|{% generation %}{{ turn.text | trim }}{% end %}{% end %}]{% end %}'
    assert ChatTemplate(source, ("[", "]")).render([("u", " hi] "), ("x", "no")]) == ("[U|hi\\]][X]", [(3, 7)])
    for wrong in ("{% for turn in turns %}", "{% end %}", "{{ turn.__class__ }}", "{% import os %}", "{{ turn.text | open }}"):
        with pytest.raises(TemplateError):
            ChatTemplate(wrong, ())


def test_main_text_leaves_the_rest_of_the_page(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><div class='site-nav'><a>Home</a></div>"
        "<div class=cookie-notice>We use cookies</div><article><h1>Short</h1><p>First &amp; best,<br>a  long\n enough paragraph of text to be seen."
        "<div class=ad>Buy</div><p>Ok.<form>mail</form></article><section id=comments><p>A reader's long comment about all of this text</section><footer>&copy;</footer>"
    )
    assert main_text(page) == "Short\n\nFirst & best, a long enough paragraph of text to be seen.\n\nOk."
    plain = "<div><a href=/>Menu</a></div><p>Without an article element this text stands alone, and is long enough.</p><p>End.</p>"
    assert main_text(plain).startswith("Without") and main_text(plain).endswith("\n\nEnd.")
    rows = extract_main_text(spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")).orderBy("page_id").collect()
    assert [(row.text == "", row.n_chars) for row in rows] == [(False, len(main_text(page))), (True, 0), (True, 0)]


def test_main_text_keeps_lists_of_links():
    sources = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(5))
    named = [f"Source {i}" for i in range(5)]
    for element in ("article", "main"):
        page = f"<ul><li><a href=/>Home</a></ul><{element}><p>{made_text(11, 40)}</p><ul>{sources}</ul><p>{made_text(12, 40)}</p><ol>{sources}</ol></{element}><p><a href=/>Next</a>"
        assert main_text(page).split("\n\n") == [made_text(11, 40), *named, made_text(12, 40), *named]


@pytest.mark.parametrize(("body", "expected"), [
    # blocks of page builders
    ("<article><div class='elementor-widget'><h2>Head</h2></div><div class='elementor-widget'><p>Body text.</div></article>", ["Head", "Body text."]),
    # end tags left out
    ("<article><ul><li class=share>Share<li>One<li>Two</ul><dl><dt class=ad>Buy<dd>Three</dl><p>Four</article>", ["One", "Two", "Three", "Four"]),
    ("<article><table><tr class=promo><td>Buy<tr><td>A<td>B</table><p class=ad>Buy<p>C</article>", ["A B", "C"]),
    ("<nav><ul><li><a href=/>Home</a></ul><main><p>Text</main>", ["Text"]),
    ("<div class=ad>Buy<article><p>An article after an advert without its end tag.</article>", ["An article after an advert without its end tag."]),
    ("<article><p>Before</div><p>After</article>", ["Before", "After"]),
    # several articles, and cards of others
    ("<article><p>" + "Long text. " * 30 + "</article><div class=ad>Buy</div><article><h2>Note</h2><p>Short.</article>", [("Long text. " * 30).strip(), "Note", "Short."]),
    ("<article><p>The story itself.</article><section class=related><article>Next story</article></section>", ["The story itself."]),
    ("<div><article>A teaser</article></div><div><p>" + "The page's long text. " * 20 + "<p>Its end.</div>", [("The page's long text. " * 20).strip(), "Its end."]),
    # parts inside a sentence
    ("<article><p>One <script>x()</script>line <button>Copy</button>of <span class=ad>Buy</span>text.</article>", ["One line of text."]),
    # without an article element
    ("<div><p>" + "First part. " * 10 + "</div><aside>x</aside><p>Short.<aside>y</aside><p>" + "Last part. " * 10, [("First part. " * 10).strip(), "Short.", ("Last part. " * 10).strip()]),
])
def test_main_text_of_odd_markup(body, expected):
    for page in (body, f"<html><head><title>t</title><body><nav><a href=/>Home</a></nav>{body}<footer>End</footer>"):
        assert main_text(page).split("\n\n") == expected


def test_main_text_of_deep_and_unclosed_markup():
    assert main_text("<div>" * 50_000 + "<article>" + "<li>x" * 20_000 + "</article>").count("x") == 20_000


def test_repetition_counts_after_a_good_start():
    start, line = " ".join("".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(2000)), "the same line again "
    column = pa.array([start, start + " " + line * 1500, line * 2000, start + " " + start[:700]])
    good, mixed, repeated, longer = quality.text_features(column)[0][:, 4]
    assert good < 0.01 and longer < 0.01 and repeated > 0.9 and mixed > 0.5


def test_quality_on_held_out_labels(spark):
    docs = spark.read.parquet(os.path.join(tables("sf0.1"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables("sf0.1"), "labels.parquet"))
    found = quality.classify(docs, quality.fit(docs, labels.where("doc_id % 5 > 0"))).select("doc_id", "kept")
    held = found.join(labels.where("doc_id % 5 = 0"), "doc_id").withColumn("good", F.expr("quality = 1 and toxic = 0"))
    right = {row.good: row.share for row in held.groupBy("good").agg(F.avg((F.col("kept") == F.col("good")).cast("double")).alias("share")).collect()}
    assert right[True] > 0.99 and right[False] > 0.9


def test_quality_of_odd_rows_and_without_labels(spark, docs):
    labels = spark.createDataFrame([(1, 0, None), (1, None, 1), (None, 0, 0), (6, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.classify(docs, quality.fit(docs, labels)).count() == docs.count()
    assert quality.classify(docs, quality.fit(docs, labels.limit(0))).where("kept").count() == docs.count()


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    assert near_copies.similar_documents(none).isEmpty() and near_copies.one_of_each(none).isEmpty()
    assert repeats.without_repeats(none).isEmpty()
    assert packing.pack(packing.document_pieces(none, tokenizer_path("byte_bpe_50k.json"), 0, 64), 64).isEmpty()
    token_files.write_coded(none, os.path.join(scratch, "coded"), tokenizer_path("word_bpe_49k.json"), 1)
    assert token_files.read_coded(spark, os.path.join(scratch, "coded")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.top_inner_products(vectors, vectors).isEmpty()
