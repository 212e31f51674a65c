"""De-duplication, leaks, neighbours, mixing and sharding against plain versions on small made-up rows."""

import random
import tempfile

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from answerscope.llm import decontamination, hamming, mixing, neighbours, repeats, sharding, simhash
from answerscope.llm.components import connected_components
from answerscope.session import staged

TEXT = "doc_id long, text string, source string, slot string"


def _reach(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def _plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trees_find_all_links():
    rng = np.random.default_rng(0)
    near = rng.integers(0, 2**63, 40, dtype=np.uint64)[:, None] ^ np.uint64(1) << rng.integers(0, 64, (40, 20), dtype=np.uint64)
    prints = np.unique(near)
    groups = np.sort(rng.integers(0, 5, len(prints)))
    a, b = hamming.BKForest(groups, prints).links(2)
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                if groups[i] == groups[j] and int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == expected and len(a) == len(expected)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    label = _reach({n for e in edges for n in e}, edges)
    assert {tuple(r) for r in found.collect()} == {(n, r) for n, r in label.items() if n != r}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(150)) for _ in range(12)]
    texts = [None, "", " \t", "one", "one two", "One  TWO", "Ünder über straße"]
    for text in base:
        texts += [text, text, text.upper(), *(text + " " + " ".join(rng.choice("xyz") for _ in range(n)) for n in (1, 2, 4))]
    rows = [(i, t, None, "old") for i, t in enumerate(texts, 3)]
    prints = {i: _plain_simhash(t) for i, t, *_ in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    label = _reach(prints, links)
    docs = spark.createDataFrame(rows, TEXT)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    left = simhash.drop_near_duplicates(docs.union(spark.createDataFrame([(None, "one", None, None)], TEXT)))
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == sorted({0, *label.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeats_equal_a_scan_of_all_windows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 2)
    shared = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 45)]
    rows = [(0, None), (1, ""), (2, " ".join("a" for _ in range(90)))]
    for i in range(3, 80):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) if rng.random() < 0.5 else rng.choice(shared) for _ in range(5)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(80, rows[10][1]), (81, rows[10][1])]
    seen, expected = set(), {}
    for i, text in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k))
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in rows], TEXT).repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.drop_repeats(docs).collect()}
    assert found == expected
    twice = repeats.drop_repeats(docs.union(docs).union(spark.createDataFrame([(None, rows[10][1], None, None)], TEXT)))
    results = [(r["doc_id"], r["n_removed"]) for r in twice.collect()]
    assert sorted(r for r in results if r[0] is not None) == sorted(2 * [(i, e[1]) for i, e in expected.items()])
    assert (None, 0) in results
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def _plain_alignment(a, b):
    best, row = 0.0, [0.0] * (len(b) + 1)
    for x in a:
        now = [0.0]
        for j, y in enumerate(b, 1):
            now.append(max(0, row[j - 1] + (1 if x == y else -0.25), row[j] - 0.25, now[-1] - 0.25))
        best, row = max(best, *now), now
    return best


def test_alignment_equals_the_plain_table():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 5, (50, 12)), rng.integers(0, 5, (50, 30))
    assert decontamination.align(a, b) == pytest.approx([_plain_alignment(x, y) for x, y in zip(a, b)])


def test_edited_copies_of_items_are_found(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(text(30))) for i in range(20)] + [(20, None), (21, "one two"), (22, "")]
    rows, expected = [(0, None), (1, ""), (2, " ".join(text(20_000)))], set()
    for i in range(3, 120):
        body = text(200)
        if i % 3 == 0:
            copy = items[i % 20][1].split()
            for at in rng.sample(range(30), 6):  # a fifth of the words
                copy[at] = "changed"
            body[50:50] = copy
            expected.add((i, i % 20))
        rows.append((i, " ".join(body)))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], TEXT)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i, _ in rows} - {i for i, _ in expected}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_ordinary_phrases_are_no_leaks():
    texts = ["How many people live in Paris?", "forty two", "What is the name of the first day after the longest night?"]
    items = decontamination.Items(texts)
    found = items.search(["I wonder how many people came to the party.", "He was forty two years old.", "Forty two!", "Forty",
                          "Tell me: how many people live in Paris", "what is the name of the first man", texts[2] + " Monday.", None])
    assert [set(f) for f in found] == [set(), set(), {1}, set(), {0}, set(), {2}, set()]


def test_a_trigram_of_many_items_is_no_seed():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    texts = ["what is the " + " ".join(word() for _ in range(12)) for _ in range(2000)]
    items = decontamination.Items(texts)
    assert items.windows(items.read("what is the matter " * 600)) == []
    assert items.search(["what is the matter " * 50 + texts[7]]) == [{7: 1.0}]


@pytest.mark.parametrize("length, step", [(40, 4), (30, 4), (30, 0)])
def test_copies_with_a_quarter_to_a_third_of_the_words_changed_are_found(spark, length, step):
    """Every fourth word is changed, or (step 0) a third of the words in random places."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(4000)]
    items = [(i, " ".join(rng.sample(words, length))) for i in range(20)]
    rows = []
    for i, text in items:  # made-up texts around each edited copy
        copy = text.split()
        for at in range(3, length, step) if step else rng.sample(range(length), length // 3):
            copy[at] = "changed"
        rows.append((i, " ".join(rng.sample(words, 50) + copy + rng.sample(words, 50)), None, None))
    found = decontamination.find_leaks(spark.createDataFrame(rows, TEXT), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_neighbours_with_all_parts_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).round(1)
    vectors[100:200] = vectors[100]  # many equal vectors: ties
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    rows += [(1000, None, None), (1001, [0.0] * 8, None), (1002, [float("nan")] * 8, None), (1003, [None] * 8, None),
             (1004, [1.0], None), (1005, [float("inf")] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), recall=1.01)
    expected = {}
    for q in range(0, 600, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.argsort(-score, kind="stable").tolist() if i != q][:20]
        expected |= {(q, rank): (i, pytest.approx(score[i])) for rank, i in enumerate(order, 1)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()} == expected
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_ties_among_many_binary_vectors_go_to_the_smallest_ids(spark):
    vectors = np.random.default_rng(4).integers(0, 2, (3000, 14)).astype(float)
    vectors[:, 0] = 1
    vectors[0] = [1] * 4 + [0] * 10  # hundreds of vectors tie for its nearest
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0"), recall=1.01).orderBy("rank").collect()
    order = np.argsort(-(vectors @ vectors[0]), kind="stable").tolist()
    assert [r["vec_id"] for r in found] == [i for i in order if i][:20]


def test_balanced_parts_keep_clusters_together():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16)) * 5
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(800, 16))
    part = neighbours.balanced_parts(neighbours.neighbour_lists(vectors, 10), 8)
    assert np.bincount(part).max() <= 105
    assert np.mean([np.bincount(part[i:i + 100]).max() for i in range(0, 800, 100)]) > 90


def _served_ideally(blocks, weights, slots):
    """Blocks of each source after some slots if all were served at once."""
    served, left = [0.0] * len(blocks), float(slots)
    while left > 1e-9:
        active = [s for s, n in enumerate(blocks) if n - served[s] > 1e-9]
        total = sum(weights[s] for s in active)
        step = min([left, *((blocks[s] - served[s]) * total / weights[s] for s in active)])
        for s in active:
            served[s] += step * weights[s] / total
        left -= step
    return served


def test_no_source_is_ever_a_block_from_its_share():
    rng = random.Random(6)
    for sources in (1, 2, 5, 9, 90):
        blocks = np.array([rng.choice([1, 3, 20, 150]) for _ in range(sources)])
        weights = np.array([rng.choice([1.0, 1.0, 2.5, 0.01, 7.3]) for _ in range(sources)])
        source, block = mixing.schedule(blocks, weights)
        served = [0] * sources
        for slots, (s, number) in enumerate(zip(source.tolist(), block.tolist()), 1):
            assert number == served[s]
            served[s] += 1
            if sources < 90 or slots % 10 == 0:
                ideal = _served_ideally(blocks, weights, slots)
                assert all(abs(a - b) < 1 + 1e-6 for a, b in zip(served, ideal)), (sources, slots)
        assert served == blocks.tolist()


def test_the_mix_holds_every_row_once(spark):
    rows = [(i, "t", ["a", "a", "a", "b", "c", None][i % 6], "old") for i in range(1000)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, TEXT)
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 2, "gone": 4}, block_rows=4).orderBy("position").collect()
    assert len(mixed) == len({r["position"] for r in mixed}) == 1002
    head = [r["source"] for r in mixed[:160]]
    assert abs(head.count("b") - 80) < 8 and abs(head.count("a") - 40) < 8
    assert mixing.mix_sources(docs).count() == 1002
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_each_of_many_sources_follows_its_own_weight(spark):
    sizes = {f"s{i}": 40 + 3 * i for i in range(150)} | {"large": 6000, None: 100}
    rows = [(i, "t", s, "old") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, TEXT), block_rows=4).orderBy("position").collect()
    assert len(mixed) == len({r["position"] for r in mixed}) == len(rows)
    order = list(dict.fromkeys((r["slot"], r["source"]) for r in mixed))
    assert [slot for slot, _ in order] == list(range(len(order)))
    names, served = list(sizes), dict.fromkeys(sizes, 0)
    blocks, weights = [-(-n // 4) for n in sizes.values()], [n ** 0.5 for n in sizes.values()]
    for slots, (_, source) in enumerate(order, 1):
        served[source] += 1
        if slots % 100 == 0:
            ideal = _served_ideally(blocks, weights, slots)
            assert all(abs(served[s] - ideal[i]) < 1 + 1e-6 for i, s in enumerate(names))


def test_shards_are_even_gapless_and_grow_into_the_new_one(spark):
    rows = [(i, "é" * (i % 7), None, "old") for i in range(6000)] + [(None, None, None, None), (None, "x", None, None), (5, "", None, None)]
    docs = spark.createDataFrame(rows, TEXT)
    found = sharding.assign_shards(docs, sharding.even_tree()).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 24)
        assert r["size"] == len((r["text"] or "").encode()) + 8
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * 250 and 150 < sum(r["grown_shard"] == 24 for r in found) < 350
    assert sharding.assign_shards(docs.limit(0), sharding.even_tree()).count() == 0


def test_shards_follow_weights(spark):
    heavy = sharding.Node("", (sharding.Node("a", shard=0, capacity=3.0), sharding.Node("b", (
        sharding.Node("b/1", shard=1), sharding.Node("b/2", shard=2, capacity=0.0)))))
    ids = spark.range(8000).select(sharding.shard_of(sharding.F.col("id"), heavy).alias("shard"))
    counts = dict(ids.groupBy("shard").count().collect())
    assert set(counts) == {0, 1} and abs(counts[0] / 8000 - 0.75) < 0.03


def test_the_first_slots_of_a_shard_follow_the_mix(spark):
    rows = [(i, f"text {i}", "small" if i % 17 == 0 else "large", None) for i in range(17_000)]
    docs = spark.createDataFrame(rows, TEXT)
    mixed = staged(corpus_pipeline.mix(spark, docs, ""), "mixed")
    place = {r["doc_id"]: r["position"] for r in mixing.mix_sources(docs).collect()}
    shards = {}
    for r in corpus_pipeline.shard(spark, mixed, "").collect():
        shards.setdefault(r["shard"], []).append((r["slot_"], place[r["doc_id"]], r["source"]))
    for found in map(sorted, shards.values()):
        assert [s for s, *_ in found] == list(range(len(found)))
        assert [p for _, p, _ in found] == sorted(p for _, p, _ in found)
    # 1,000 and 16,000 rows have weights of 1 to 4: a fifth of the first slots, not a seventeenth.
    head = [source for found in shards.values() for _, _, source in sorted(found)[:100]]
    assert 0.17 < head.count("small") / len(head) < 0.23


def test_the_pipeline_keeps_clean_documents_with_all_their_columns(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    # Made up: "zorkface" stands for an insult; names of other columns are those of the operators' results.
    item = prose(20)
    texts = {i: prose(60) for i in range(60)} | {i: f"you are a zorkface {prose(8)}" for i in range(60, 100)}
    texts |= {100: texts[0], 101: f"{prose(30)} {item} {prose(30)}", 102: None, 103: ""}
    own = ["score", "predicted", "block", "slot", "position", "shard", "size"]
    docs = spark.createDataFrame(
        [(i, text, None if i % 9 == 0 else f"s{i % 3}", *(None if i % 5 == 0 else f"{c} {i}" for c in own)) for i, text in texts.items()],
        "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in own))
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns[:len(docs.columns)] == docs.columns
    kept = {r["doc_id"]: tuple(r[c] for c in docs.columns) for r in found.collect()}
    assert kept == {r["doc_id"]: tuple(r) for r in docs.collect() if r["doc_id"] in kept}
    assert set(kept) == set(range(60)) | {102}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = staged(stage(spark, empty, folder), "empty")
        assert empty.columns[:len(docs.columns)] == docs.columns and empty.count() == 0
