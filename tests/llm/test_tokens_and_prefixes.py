"""Byte-pair tokens against a public encoder, infilling cuts and prefix tries against brute force."""

import hashlib
import random
import re

import pytest
from tokenizers import Tokenizer as Encoder

from glyphtext.llm import byte_pairs, infilling, prefix_trie

SPACES = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def encoders():
    path = byte_pairs.tokenizer_file()
    with open(path, encoding="utf-8") as file:
        return byte_pairs.BytePairs(file.read()), Encoder.from_file(path)


def test_tokens_equal_a_public_encoder(spark, encoders):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\n x", "ok<|endoftext|> ok", "a" * 5000, "it's 'll 漢字 é😀"] + [
        "".join(rng.choice("aabething  \n\t'sré漢😀\x85١9<|endoftext|>") for _ in range(rng.randrange(200))) for _ in range(300)]
    tokenizer = byte_pairs.Tokenizer(spark, byte_pairs.tokenizer_file())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = rows.select("doc_id", tokenizer.encode(rows.text).alias("ids")).select("doc_id", "ids", tokenizer.decode("ids").alias("back"))
    for row in found.collect():
        want = encoders[1].encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.back == encoders[1].decode(want, skip_special_tokens=False)
    assert found.limit(0).count() == 0


def test_long_words_are_merged_like_short_ones(encoders):
    rng = random.Random(4)
    words = ["".join(rng.choice("aabcdeings0") for _ in range(rng.randrange(1, 120))).encode() for _ in range(300)]
    assert encoders[0].merged(words) == [encoders[0].merged_long(w) for w in words]


def cut_by_hand(doc_id, text):
    """(n, form, prefix, middle, output) by plain tokenising of the whole text."""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples_equal_plain_cuts_and_restore_the_text(spark):
    rng = random.Random(8)
    words = ["alpha", "é", "<", "<P", "S>", "漢字", "x" * 90, " "]
    text = lambda n: "".join(rng.choice(words) + rng.choice(SPACES) * rng.randrange(3) for _ in range(n))
    shared = text(900)
    texts = [None, "", " ", "\n\n", "one", " one", "one ", "has <M> in it", "y" * 20_000, " " * 20_000] + [
        text(rng.randrange(12)) + rng.choice(["", shared]) + text(rng.randrange(400)) for _ in range(150)]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts * 2)], "doc_id long, text string, form string")
    made = infilling.fill_in_middle(rows)
    found = made.select("doc.doc_id", "doc.text", "n", "form", "prefix_chars", "middle_chars", "output", infilling.restore(made.output, made.form).alias("back")).collect()
    for row in found:
        assert tuple(row)[2:7] == cut_by_hand(row.doc_id, row.text or "") and row.back == (row.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"} and len(found) == len(texts) * 2
    assert infilling.fill_in_middle(rows.limit(0)).count() == 0


def test_shared_passages_fall_into_shared_chunks():
    rng = random.Random(1)
    passage = bytes(rng.randrange(97, 123) for _ in range(20_000))
    chunks = lambda text: {text[a:b] for a, b in zip([0, *infilling.chunk_ends(text)], infilling.chunk_ends(text))}
    one, two = chunks(b"a few words " + passage), chunks(b"quite another beginning " + passage + b" and end")
    assert len(one & two) > 0.8 * len(one) > 10


def trie_by_hand(chats):
    """Every node of the trie over {conv_id: [(role, text), ...]}, by its first turns."""
    members = {}
    for conv, turns in chats:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda m: [c for c in below if len(c) == len(m) + 1 and c[:len(m)] == m]
        ended = sorted(c for c, turns in chats if tuple(turns) == node)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)), sum(not children(m) for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("turns_per_shard", [25, 1_000_000])
def test_prefix_trie_equals_brute_force(spark, turns_per_shard):
    rng = random.Random(6)
    chats = [(i, [(rng.choice("ua"), rng.choice(["", "hi", "well"])) for _ in range(rng.randrange(5))]) for i in range(120)]
    chats += [(200 + i, [("u", "same")] * 3) for i in range(80)] + [(400 + i, [("u", "on and on")] * (70 + i // 2)) for i in range(3)]
    rows = [(c, n, role or None, text or None) for c, turns in chats for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    chats = [(c, t) for c, t in chats if t]
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = prefix_trie.prefix_trie(sequences, turns_per_shard).collect()
    assert sorted((tuple(r) for r in found), key=str) == trie_by_hand(chats)


def test_prefix_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "u", "a"), (None, None, None, None), (5, None, "", ""), (5, 1, "u", "a"), (5, 1, "u", "a")]
    found = {r.depth: r for r in prefix_trie.prefix_trie(prefix_trie.turn_sequences(spark.createDataFrame(rows, schema))).collect()}
    assert [found[d].n_convs for d in range(4)] == [2, 2, 2, 1] and found[3].conv_id == 5 and found[0].conv_id is None
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(spark.createDataFrame([], schema))).count() == 0
