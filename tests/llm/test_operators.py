"""The corpus operators against brute-force versions over small made-up rows."""

from __future__ import annotations

import os
import random
import time
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from livetally.llm import (
    components,
    decontamination,
    licenses,
    line_dedup,
    neighbours,
    packing,
    page_text,
    personal_data,
    quality,
    simhash,
    toxicity,
)

WORDS = [f"w{n}" for n in range(60)]


def texts(count: int, seed: int = 1, words: int = 40) -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated and random ones."""
    draw = random.Random(seed)
    made = [" ".join(draw.choices(WORDS, k=draw.randint(1, words))) for _ in range(count)]
    return [None, "", " \n\t", *made, *made[:5], " ".join(WORDS) * 50]


def table(spark, values, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(values)), columns)


def test_simhash_groups_match_all_pairs(spark):
    rows = texts(60)
    rows += [text + " more" for text in rows[3:20]]
    prints = []
    for text in rows:
        words = [w for w in re.split(r"[ \t-\r]+", (text or "").lower()) if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        bits = [sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) for bit in range(64)]
        prints.append(sum(1 << bit for bit in range(64) if 2 * bits[bit] > len(shingles)))
    group = list(range(len(rows)))
    for _ in rows:  # long enough for the smallest number to reach everything linked
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: (prints[i], group[i]) for i in range(len(rows))}
    kept = simhash.keep_one(table(spark, rows, "doc_id long, text string"))
    assert kept.count() == len(set(group)) and kept.columns == ["doc_id", "text"]


def test_components_reach_the_smallest_node(spark):
    draw = random.Random(5)
    edges = [(500, k) for k in range(300, 700)]  # a hub
    edges += [(k, k + 1) for k in range(1000, 1040)]  # a chain
    edges += [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(200)]
    reached = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for _ in reached:
        for a, b in edges:
            reached[a] = reached[b] = min(reached.get(a, a), reached.get(b, b))
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {node: least for node, least in reached.items() if node != least}


def test_benchmark_words_match_every_window(spark):
    rows = texts(40, words=80)
    items = [rows[5], " ".join(WORDS[:12]), "w1 w2 w3", "w7", None, "", rows[8].upper() + "!"]
    rows += ["x " + " ".join(WORDS[:11]) + " y", "W1, w2. w3"]
    split = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    windows = defaultdict(set)
    for number, item in enumerate(items):
        words = split(item)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(number)
    expected = {}
    for number, text in enumerate(rows):
        words, hit, shared = split(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    shared |= owners
        expected[number] = (len(words), len(hit), sorted(shared))
    benchmark = table(spark, items, "item_id long, text string")
    found = decontamination.benchmark_overlap(table(spark, rows), benchmark)
    counted = found.select("doc_id", "n_words", decontamination.hit_words(found.spans).alias("hit"), "items").collect()
    assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in counted} == expected


def test_repeated_lines_go_once(spark):
    shared = "this line has more than five words\nshort one\nand this one has five too"
    rows = [shared, "own words of this text only\n" + shared, "short one", None, "", shared]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert [found[k].text for k in range(6)] == [shared, "own words of this text only", "short one", None, "", ""]
    assert [found[k].deleted_lines for k in range(6)] == [0, 3, 0, 0, 0, 3]


def test_short_lines_go_with_a_passage_whose_long_line_stood_alone_before(spark):
    long = "this line has more than five words"
    passages = [f"{before}\n{long}\n{after}" for before, after in (("one", "two"), ("three", "four"), ("five", "six"), ("seven", "eight"))]
    rows = [long, *passages, *passages, "a b\nc d e\nother", "a b\nc d e\nf", "a b\nc d e\nf"]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    once = ["one\ntwo", "three\nfour", "five\nsix", "seven\neight"]
    assert [found[k] for k in range(len(rows))] == [long, *once, "", "", "", "", rows[9], "f", ""]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = texts(50) + ["<|endoftext|> é　日本 👍"]
    packed = packing.pack_documents(table(spark, rows), os.path.join(folder, "byte_bpe_50k.tiktoken"), tokens=256).toPandas()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), dtype="<u4").tolist()
        assert ids == [*whole.encode(rows[doc_id] or "", add_special_tokens=False).ids, 0]
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        ends = pieces["length"].cumsum()
        assert ends.max() <= 256 and (ends - pieces["length"] == pieces["offset"]).all()


def test_neighbours_match_all_pairs(spark):
    made = np.random.default_rng(0).normal(size=(400, 8))
    rows = [*made.tolist(), *[made[0].tolist()] * 40, None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    vectors = table(spark, rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 5, shard_vectors=150).toPandas()
    usable, hits = np.array(rows[:440]), []
    for query in range(0, 440, 20):
        scores = usable @ usable[query]
        nearest = [k for k in np.lexsort((np.arange(440), -scores.round(9))) if k != query][:5]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert np.allclose(mine["score"], scores[mine["vec_id"]]) and list(mine["rank"]) == [1, 2, 3, 4, 5]
        hits.append(len(set(mine["vec_id"]) & set(nearest)) / 5)
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_equally_near_vectors_rank_by_id(spark):
    draw = np.random.default_rng(2)
    rows = [[1.0, *vector] for vector in draw.normal(size=(60, 7)).tolist()]  # all as near to the query
    vectors = table(spark, [[1.0] + [0.0] * 7, *rows], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id = 0"), 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))


def test_neighbours_reach_every_cluster():
    draw = np.random.default_rng(0)
    made = draw.normal(size=(150, 64))[draw.integers(0, 150, 6000)] + 0.8 * draw.normal(size=(6000, 64))
    vectors = (made / np.linalg.norm(made, axis=1, keepdims=True)).astype(np.float32)
    found, _ = neighbours.search_graph(vectors, neighbours.neighbour_graph(vectors), vectors[::20], 20)
    nearest = np.argsort(-(vectors[::20] @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found, nearest, strict=True)]) >= 0.95


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>'</script></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy now</div>"
        "<article><h1>Head &amp; line</h1><p>One\n two<br>three<p>Short.</p><div class='comments'><p>Nice!</p></div></article><footer>&copy; x</footer>"
    )
    found = page_text.extract_text(table(spark, [page, None, "", "<p>", "<nav>only"], "page_id long, html string")).orderBy("page_id")
    assert [r.text for r in found.collect()] == ["Head & line\nOne two three\nShort.", "", "", "", ""]


def test_pages_without_an_article_tag():
    made_up = "<nav><a href=/>Home</a></nav><div class=ad>Buy now</div><{0}><h1>Head</h1><p>{1}</p><p>Short.</p></{0}><footer>&copy; x</footer>"
    text = "It was the first of the days that they had to wait for, and nobody in the town knew why it came so late."
    for tag in ("article", "div", "section"):
        assert page_text.main_text(made_up.format(tag, text)) == f"Head\n{text}\nShort."
    assert page_text.main_text("<nav>only</nav><div class=ad>" + text) == ""


def test_stray_end_tags_take_linear_time():
    def seconds(count: int) -> float:
        start = time.perf_counter()
        assert len(page_text.blocks_of("<p class=x><article>" + "<div>x</p>" * count)) == count
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.01)


def test_license_notices(spark):
    notice = licenses.TEMPLATES[3][1]
    changed = notice.replace("charge", "cost")
    rows = ["a b " + notice, changed, "Released under the MIT License.", "released under the license", None, "", "Licensed under CC BY-NC-SA 4.0"]
    found = licenses.find_licenses(table(spark, rows)).orderBy("doc_id").collect()
    assert [[n.license for n in r.notices] for r in found] == [["MIT"], ["MIT"], ["MIT"], [], [], [], ["CC BY-NC-SA"]]
    assert found[0].notices[0]["from"] == 2 and found[0].notices[0].containment == 1.0


def test_license_texts_and_short_forms():
    known = licenses.Templates(licenses.TEMPLATES)
    whole = {name: text for name, text in licenses.TEMPLATES if len(text) > 600}
    for name, text in whole.items():
        words = text.split()
        words[::60] = ["changed"] * len(words[::60])
        found = known.matches(["before it " + " ".join(words)], licenses.CONTAINMENT)[0]
        assert [match[0] for match in found] == [name] and found[0][2] - found[0][1] > 0.9 * len(words)
    short = {
        "Licensed under MIT": "MIT",
        "released under an MIT license": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC BY-SA",
        "available under the Eclipse Public License 2.0": "EPL",
    }
    assert [[match[0] for match in found] for found in known.matches(list(short), licenses.CONTAINMENT)] == [[name] for name in short.values()]


def test_personal_data_formats(spark):
    # Made-up addresses and numbers.
    rows = ["日本 a@b.co 👍 10.0.0.1 and 256.1.1.1", "4111 1111 1111 1111, +1 (907) 555-1190", None, "", "none", "a@b.co " * 3000]
    found = personal_data.personal_data(table(spark, rows)).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.spans] for r in found]
    assert spans[:5] == [[("email", 3, 9), ("ip", 12, 20)], [("card", 0, 19), ("phone", 21, 38)], [], [], []]
    assert spans[5] == [("email", 7 * k, 7 * k + 6) for k in range(3000)]


def test_personal_data_learns_identifiers_from_context(spark):
    # Made-up sentences; the word before known addresses also stands before other identifiers.
    rows = [f"contact user{k}1234@mail{k}.example now" for k in range(30)] + ["contact 77AB4410X now", "weight 77AB4411X kg"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(table(spark, rows)).collect()}
    assert found[30] == ["other"] and found[31] == []


@pytest.mark.parametrize(
    "seeds",
    [
        [f"{name}@mail.example" for name in ("anna", "ben", "cleo", "dan", "eva", "finn", "gus", "hana")],
        [f"+1 (907) 555-11{k}" for k in range(10, 18)],
        ["4111 1111 1111 1111", "4242 4242 4242 4242", "5555 5555 5555 4444", "5105 1051 0510 5100", "4012 8888 8888 1881", "6011 1111 1111 1117", "6011 0009 9013 9424", "5200 8282 8282 8210"],
    ],
)
def test_personal_data_learns_from_whole_matches(spark, seeds):
    # Made-up addresses and numbers, without digits or with blanks between them.
    rows = [f"contact {seed}" for seed in seeds] + ["contact 77AB4410X", "weight 77AB4411X"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(table(spark, rows)).collect()}
    assert found[len(seeds)] == ["other"] and found[len(seeds) + 1] == []


def test_personal_data_learns_where_secrets_stand(spark):
    # Made-up keys. The last texts have a late first digit, a far word and a key without a telling word.
    draw = random.Random(9)
    key = lambda length: "".join(draw.choices("0123456789abcdef", k=length))
    rows = [f'so {word} token = "{key(40)}" and' for word in WORDS[:12]] + [
        'x token = "abcdefghijklmnopqrstuvwxyzabcdefgh1234"', 'x token = "77AB4410X"', "token = " + " " * 100 + f'"{key(40)}"', f"{WORDS[1]}, {key(40)}"
    ]
    found = {r.doc_id: [(s.kind, s.end - s.start) for s in r.spans] for r in personal_data.personal_data(table(spark, rows)).collect()}
    assert [found[k] for k in range(12)] == [[("other", 40)]] * 12
    assert [found[k] for k in range(12, 16)] == [[("other", 38)], [("other", 9)], [("other", 40)], []]


def test_harmless_phrases_cancel_what_they_hold():
    draw = random.Random(8)
    lexicon = toxicity.Lexicon((("bad", 1.0), ("wor*", 2.0)), exceptions=("bad luck", "the worst luck", "not bad"))
    for _ in range(300):
        words = draw.choices(["bad", "luck", "worst", "the", "not", "word"], k=draw.randint(1, 12))
        phrases = [phrase.split() for phrase in lexicon.exceptions]
        inside = {k + n for p in phrases for k in range(len(words)) if words[k : k + len(p)] == p for n in range(len(p))}
        total = sum({"bad": 1, "worst": 2, "word": 2}.get(word, 0) for k, word in enumerate(words) if k not in inside)
        text = " ".join(words)
        assert toxicity.level(text, lexicon) == pytest.approx(total / (1 + (len(text) + 2) / 1000) ** 0.5)


def test_exception_phrases_are_learned(spark):
    made = [(" ".join(["you", "grumbol", *random.Random(k).choices(WORDS, k=9)]), 1) for k in range(40)]
    made += [(f"{WORDS[k]} grumbol soup {WORDS[-k]}", 0) for k in range(1, 5)] + [(" ".join(WORDS), 0)] * 200
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(made, "text string, toxic int"))
    assert "grumbol soup" in lexicon.exceptions and "you grumbol" not in lexicon.exceptions
    assert toxicity.score_text("a grumbol soup", lexicon) < 0.5 <= toxicity.score_text("you grumbol", lexicon)


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(3)
    made = [(k, " ".join(draw.choices(WORDS, k=30) + (["grumbol"] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(made[:300], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled)
    held_out = spark.createDataFrame([*made[300:], (400, None, 0), (401, "GRUMB0L", 1)], "doc_id long, text string, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(held_out, lexicon).collect()}
    assert all((scored[k] >= 0.5) == bool(toxic) for k, _, toxic in [*made[300:], (400, None, 0), (401, "", 1)])
    assert toxicity.learn_lexicon(labelled.limit(0)).weights == ()


def test_quality_keeps_good_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    right = labels.join(kept.select("doc_id").withColumn("kept", quality.F.lit(1)), "doc_id", "left").fillna(0).toPandas()
    assert (right["kept"] == right["quality"]).mean() >= 0.9
    assert right[right["quality"] == 1]["kept"].mean() >= 0.98


@pytest.mark.parametrize(
    "apply",
    [
        simhash.near_duplicates,
        line_dedup.drop_repeated_lines,
        personal_data.personal_data,
        licenses.find_licenses,
        quality.keep_good,
    ],
)
def test_empty_tables_stay_empty(spark, apply):
    assert apply(table(spark, ["x"]).limit(0)).count() == 0


def test_packing_goes_on_while_it_gains():
    draw = random.Random(2)
    lengths = [draw.randint(20, 100) for _ in range(1000)]
    found = packing.evolve(lengths, 150, "0", [])
    assert sorted(item for group in found for item in group) == list(range(1000))
    assert max(sum(lengths[item] for item in group) for group in found) <= 150
    assert len(packing.best_fit(list(range(1000)), lengths, 150)) == 407 and len(found) <= 405


def test_least_sequences_is_never_above_the_best_packing():
    assert packing.least_sequences([60] * 5 + [30] * 3, 100) == 5 and packing.least_sequences([60] * 5 + [50] * 3, 100) == 7
    draw = random.Random(3)
    for _ in range(200):  # sequences that are cut up fit together again
        ends = [sorted(draw.sample(range(1, 50), draw.randint(0, 5))) for _ in range(9)]
        pieces = [b - a for cut in ends for a, b in zip([0, *cut], [*cut, 50])]
        assert packing.least_sequences(pieces, 50) == 9
        assert packing.least_sequences(draw.sample(pieces, len(pieces) // 2 + 1), 50) <= 9
