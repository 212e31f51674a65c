"""Periodic runs, the conversation trie and chat sequences against plain versions on small made-up rows."""

import hashlib
import random
from collections import defaultdict

from answerscope.llm import chat, periodic, trie

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def _plain_runs(words):
    runs, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            smaller = any(all(a == b for a, b in zip(run, run[d:])) for d in range(1, q))
            if len(run) >= max(6, 4 * q) and not smaller:
                runs.append((i, len(run), q))
            i = j + 1
    return sorted(runs)


def _repetitive(rng):
    letters, words = "abcdefghi"[:rng.choice([1, 2, 3, 9])], []
    for _ in range(rng.randint(1, 6)):
        words += [rng.choice(letters) for _ in range(rng.randint(1, 12))] * rng.randint(1, 7)
    return words


def test_runs_equal_a_scan_of_all_periods(spark):
    rng = random.Random(1)
    texts = [_repetitive(rng) for _ in range(150)]
    rows = [(i, " \n".join(words), "old") for i, words in enumerate(texts)]
    rows += [(900, None, None), (900, None, None), (901, " \t", None), (None, "Ja ja " * 4, None), (902, "ü ü " * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = texts[row["doc_id"]] if row["doc_id"] is not None and row["doc_id"] < 900 else (
            {None: ["Ja", "ja"] * 4, 902: ["ü ü"] * 9}.get(row["doc_id"], []))
        runs = [tuple(r) for r in row["runs"]]
        assert (row["n_words"], runs) == (len(words), _plain_runs(words))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_long_text_keeps_its_long_periods(spark):
    rng = random.Random(2)
    period = [str(rng.random()) for _ in range(30_000)]
    words = ["start", *period * 4, "end"]
    found = periodic.periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in found["runs"]] == [(1, 120_000, 30_000)]
    assert found["collapsed"].split() == ["start", *period, "end"]


def _conversations(rng):
    """Made-up chats with common beginnings, equal copies, nulls and odd turn numbers."""
    rows = [(1, None, None, None), (1, 5, "user", "ü"), (1, -2, "user", "b"), (2, 0, "", ""), (3, 0, "", "")]
    for conv in range(10, 90):
        texts = rng.choice([["hello"], ["hello", "hi", "bye"], ["x"] * 40, []]) + [rng.choice("abc") for _ in range(rng.randint(0, 4))]
        rows += [(conv, 3 * i, ("user", "assistant", "tool\n")[i % 3], t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return [(*row, 1, "old") for row in rows], {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in said.items()}


def _plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    ends = {node: ",".join(str(c) for c in convs if len(conversations[c]) == len(node)) for node, convs in members.items()}
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves[node],
             saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items()}


def test_trie_equals_all_prefixes(spark):
    rows, expected = _conversations(random.Random(3))
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "old")], TURNS)
    found = [tuple(r) for r in trie.conversation_trie(turns, tree_size=3).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_trie(expected)
    silent = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    found = {tuple(r) for r in trie.conversation_trie(turns, silent).collect()}
    assert found == _plain_trie(expected | {5: []})
    assert trie.conversation_trie(turns.limit(0)).count() == 0


def test_radix_nodes_grow_through_all_layouts():
    rng = random.Random(4)
    root = trie.Node(b"")
    keys = [bytes([a, b, *rng.randbytes(2)]) for a in range(256) for b in (0, a)][::-1]
    keys = list(dict.fromkeys(keys))
    for entry, key in enumerate(keys):
        trie.insert(root, key, entry)
        assert len(root.below()) == len({k[0] for k in keys[:entry + 1]})
    found, stack = {}, [(root, b"")]
    while stack:
        node, above = stack.pop()
        if node.entry is not None:
            found[above + node.prefix] = node.entry
        stack += [(child, above + node.prefix) for child in node.below()]
    assert found == {key: entry for entry, key in enumerate(keys)}


def test_chat_sequences_give_every_conversation_back(spark):
    rows, expected = _conversations(random.Random(5))
    quoting = ["</s>[INST] ok [/INST]", "<\\/s> \\ [\\\\/ROLE] [[INST]", "[ROLE]x[/ROLE]</s", "s>"]  # made up to look like marks
    rows += [(-7, i, ("user", "assistant", "[ROLE]")[i % 3], text, 1, "old") for i, text in enumerate(quoting)]
    expected[-7] = [(("user", "assistant", "[ROLE]")[i % 3], text) for i, text in enumerate(quoting)]
    turns = spark.createDataFrame(rows, TURNS)
    for most in (60, chat.SEQUENCE_TOKENS):
        found = chat.read_conversations(chat.training_sequences(turns, sequence_tokens=most)).collect()
        assert len(found) == len(expected)
        for row in found:
            said = expected[row["conv_id"]]
            assert [tuple(t) for t in row["turns"]] == said
            assert row["trained"] == "".join(text for role, text in said if role == "assistant")
    assert chat.training_sequences(turns.limit(0)).count() == 0


def test_chat_tokens_see_their_own_conversation_only(spark):
    # Made-up chats: the first two share a turn, the third one is a copy.
    chats = {1: ["hi", "yes"], 2: ["hi", "no", "why"], 3: ["hi", "yes"], 4: ["new"]}
    rows = [(c, i, ("user", "assistant")[i % 2], t) for c, texts in chats.items() for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    utf8 = lambda text: list(text.encode())
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        (sequence,) = chat.training_sequences(turns, encode=utf8).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    text = bytes(sequence["tokens"]).decode()
    assert sorted(text.count(t) for t in ("[INST]hi[/INST]", "yes</s>", "no</s>", "[INST]why[/INST]", "[INST]new[/INST]")) == [1] * 5
    for conv in sequence["conversations"]:
        last = sequence["segments"][conv["segment"]]
        spans = [(a["begin"], a["end"]) for a in last["attends"]] + [(last["begin"], last["end"])]
        seen = "".join(text[a:b] for a, b in spans)
        assert [t for _, t in chat.turns_of(seen)] == chats[conv["conv_id"]]
        assert [p for a, b in spans for p in sequence["position_ids"][a:b]] == list(range(len(seen)))
