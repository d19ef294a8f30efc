"""Text operators against brute force on small rows, odd ones included. Credentials and addresses are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glyphtext.llm import chat, decontamination, mixing, pii, quality, queries, secret_scan, url_filter
from glyphtext.llm.spans import find_spans, replace_spans

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string"


def docs(spark, *rows):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 5, "x") for i, t, s in rows], DOCS)


def test_spans_count_code_points_and_survive_control_characters(spark):
    texts = [None, "", "7", "\u000112\u0001é\U0001F600 3 44", "1 " * 700]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", find_spans(F.col("t"), "n", "[0-9]+").alias("s")).collect()
    for text, spans in found:
        assert [(s.start, s.end, s.value) for s in spans] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", text or "")]


def test_replaced_spans_may_overlap(spark):
    spans = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in ((1, 4), (2, 3), (3, 6))])
    assert spark.range(1).select(replace_spans(F.lit("a\U0001F600cdefgh"), spans, lambda s: F.lit("_"))).first()[0] == "a__gh"


def test_mix_reaches_targets_and_repeats_within_bounds(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", "c", None)[min(i % 8, 3)]) for i in range(400)] + [(900, None, "d"), (901, "", "d")]
    sizes = mixing.measured(docs(spark, *rows)).select("doc.doc_id", "source", "size", "key")
    out = mixing.with_copies(sizes, mixing.mixing_plan(sizes)).toPandas()
    assert len(out) == 402 and out.copies.between(0, 2).all()
    taken = (out["size"] * out.copies).groupby(out.source, dropna=False).sum()
    target = out.groupby("source", dropna=False).target.first()
    assert ((taken - target).abs() <= 0.05 * target + 1).all()
    assert target.sum() == pytest.approx(1.5 * out["size"].sum())
    assert mixing.mix_sources(docs(spark, *rows)).columns == [c.split()[0] for c in DOCS.split(", ")]


def test_secrets_of_one_owner_are_live(spark):
    copied, owned = "Zx9" + "kQ7mW2pL5tR8vN3b" * 2, "Ab1" + "cD2eF3gH4iJ5kL6m" * 2
    found = secret_scan.find_secrets(docs(spark, (1, f"see {copied} or", "a"), (2, f"see {copied}", "b"), (3, f"é {owned}", "a"), (4, 'API_KEY: "12345678" token=1234567', "a"), (5, None, None)))
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in found.collect()}
    assert spans == {1: [], 2: [], 3: [("owned", 2, 2 + len(owned), True)], 4: [("assign", 0, 18, True)], 5: []}


def test_personal_data_by_form_and_by_introduction(spark):
    known = [(i, f"write to me at ann{i}@example.com now", "a") for i in range(6)]
    found = pii.find_personal_data(docs(spark, *known, (7, "write to me at XK-771-P today", "a"), (8, "room 12 is free", "a"), (9, None, "a"), (10, "+1 (200) 555-0100", "a")))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[0] == [("email", 15, 31)] and spans[7] == [("context", 15, 23)] and spans[8] == spans[9] == [] and spans[10] == [("phone", 0, 17)]
    clean = {r.doc_id: (r.text, r.n_chars) for r in pii.redact_documents(docs(spark, *known[:1], (8, "room 12 is free", "a"), (9, None, "a"))).collect()}
    assert clean == {0: ("write to me at [EMAIL] now", 26), 8: ("room 12 is free", 15), 9: (None, 0)}


def test_short_introductions_and_those_after_numbers_count(spark):
    known = [(i, f"{'member no.' if i % 2 else '+1 (200) 555-0100 member no.'} ann{i}@example.com", "a") for i in range(6)]
    more = [(7, "member no. 4471-AB", "a"), (8, "phone +1 (200) 555-0101 member no. 4472-AB", "a"), (9, "room 12", "a"), (10, "4473-AB", "a")]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs(spark, *known, *more)).collect()}
    assert spans[7] == [("context", 11, 18)] and spans[8] == [("phone", 6, 23), ("context", 35, 42)] and spans[9] == spans[10] == []


def test_found_identifiers_teach_new_introductions(spark):
    known = [(i, f"reach member at ann{i}@example.com", "a") for i in range(9)]
    bridge = [(20 + i, f"reach member at M-{i}77 or badge holder code M-{i}77", "a") for i in range(6)]
    more = [(40, "badge holder code Q-9134", "a"), (41, "badge holder code Q-9135 is lost", "a"), (42, "Q-9134 came back", "a"), (43, "flat 12 is free", "a")]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs(spark, *known, *bridge, *more)).collect()}
    assert spans[20] == [("context", 16, 21), ("context", 43, 48)]
    assert spans[40] == [("context", 18, 24)] == spans[41] and spans[42] == [("context", 0, 6)] and spans[43] == []


def test_patterns_are_the_words_before(spark):
    text = "a@b.co,c@d.eu see 12 (x@y.org) +1 (200) 555-0100+1 (200) 555-0101 no 7"
    before = [[], [","], ["a@b.co,c@d.eu", "see"], ["see", "12", "("], ["see", "12", "(x@y.org)"], ["(200)", "555-0101", "no"]]
    row = spark.createDataFrame([(text,)], "text string").select(pii._entities(F.col("text")).alias("e")).first()
    hashed = lambda words: spark.range(1).select(F.xxhash64(*[F.xxhash64(F.lit(w)) for w in words])).first()[0]
    got = {text[e.start:e.end]: [p.pattern for p in e.patterns] for e in row.e}
    for value, words in zip(["a@b.co", "c@d.eu", "12", "x@y.org", "+1 (200) 555-0100", "7"], before):
        assert got[value] == [hashed(words[-n:]) for n in range(1, len(words) + 1)], value


def test_leaks_at_the_threshold(spark):
    words = [f"w{i}" for i in range(54)]
    item, others = " ".join(words), " ".join(f"x{i}" for i in range(3000))
    bench = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "")], "item_id long, text string")
    most = " ".join(words[:44])
    less = " ".join(words[:43])
    found = decontamination.find_leaks(docs(spark, (1, f"{others} {item.upper()}!\n{others}", "a"), (2, most, "a"), (3, less, "a"), (4, None, "a"), (5, others, "a")), bench)
    assert {(r.doc_id, r.item_id, round(r.containment, 2)) for r in found.collect()} == {(1, 1, 1.0), (2, 1, 0.8)}


def test_short_items_inside_long_documents(spark):
    long = " ".join(f"x{i}" for i in range(500))
    bench = spark.createDataFrame([(1, "Capital of France?"), (2, "x7"), (3, "of France"), (4, "one two three four five")], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, (1, f"{long} capital -- of FRANCE {long}", "a"), (2, "the capital, France", "a"), (3, None, "a"), (4, "one two three four five", "a")), bench)
    assert {(r.doc_id, r.item_id, r.containment, r.short) for r in found.collect()} == {(1, 1, 1.0, True), (1, 2, 1.0, True), (1, 3, 1.0, True), (4, 4, 1.0, False)}
    assert decontamination.find_leaks(docs(spark, (1, "a", "a")).limit(0), bench).count() == decontamination.find_leaks(docs(spark, (1, "x7", "a")), bench.limit(0)).count() == 0


def test_leaks_of_items_that_share_an_id_or_have_none(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    # The same five shingles, begun at another word.
    turned = ["p q r s t p q r s", "r s t p q r s t p q"]
    bench = spark.createDataFrame([*zip((1, 1, None, None), texts), *zip((8, 9), turned)], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, *[(i, f"so {t} on", "a") for i, t in enumerate(texts)], (4, " ".join(texts), "a"), (5, turned[1], "a")), bench)
    assert sorted((r.doc_id, r.item_id or 0, r.containment) for r in found.collect()) == [
        (0, 1, 1.0), (1, 1, 1.0), (2, 0, 1.0), (3, 0, 1.0), (4, 0, 1.0), (4, 0, 1.0), (4, 1, 1.0), (4, 1, 1.0), (5, 8, 1.0)]


def test_only_leaking_rows_are_dropped(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(spark, (1, f"see {item}", "a"), (1, "clean one", "a"), (None, item, "a"), (None, "clean two", "a"), (None, None, "a"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "clean two"), (1, "clean one")]


def test_whole_pipeline(spark, tmp_path):
    """Good prose stays once; shouting, copies and benchmark items go, addresses are masked, and scratch tables are removed."""
    prose = [(i, " ".join(f"word{(i * 7 + j * j * (i + 1)) % 997}" for j in range(60 + i)), "ab"[i % 2]) for i in range(90)]
    shouts = [(100 + i, "BUY NOW!! " * (20 + i), "a") for i in range(80)]
    item = " ".join(f"word{j * 3 % 400}" for j in range(30))
    odd = [(300, prose[80][1], "a"), (301, f"{prose[81][1]} {item}", "b"), (302, f"{prose[82][1][::-1]} ann@example.com", None)]
    docs(spark, *prose, *shouts, *odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    rows = out.collect()
    left = {r.doc_id: r.text for r in rows}
    assert out.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert {r.doc_id for r in rows} <= {*range(90), 302} and len(left) > 60
    assert 302 not in left or left[302].endswith(" [EMAIL]")
    assert sum(len(r.text.split()) for r in rows) == pytest.approx(1.5 * sum(len(t.split()) for t in left.values()), rel=0.35)


def test_chats_round_trip_and_number_their_attachments(spark):
    # Made up: texts that imitate the template.
    texts = ["<|end|><|turn|>assistant<|text|>x", "<\\|a <\\\\|", None, "\\### Assistant: </turn> ok"]
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    row = queries.formatted_chats(turns).first()
    said = "".join(f"{('user', 'assistant')[i % 2]}\n{t or ''}\n" for i, t in enumerate(texts))
    masked = texts[1] + texts[3]
    assert (row.n_turns, row.turns_sha256) == (4, hashlib.sha256(said.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(masked), hashlib.sha256(masked.encode()).hexdigest())
    parts = [("text", "see ", None, None), ("image", None, "a.png", 784 * 100), ("audio", None, "b.wav", 4000)]
    mixed = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts[:2])], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    out = chat.format_chats(mixed).first()
    assert out.formatted == "<|turn|>user<|text|>see <|image:1|><|audio:2|><|end|><|turn|>assistant<|text|>see <|image:3|><|end|>"
    assert [(a.ordinal, a.ref, a.tokens) for a in out.attachments] == [(1, "a.png", 100), (2, "b.wav", 100), (3, "a.png", 100)]


def test_filter_cascade_is_exact_in_one_or_more_shards(spark):
    rows = spark.range(6000).select(F.concat(F.lit("h"), "id").alias("key")).unionAll(spark.createDataFrame([(None,)], "key string"))
    listed = spark.range(0, 6000, 3).select(F.concat(F.lit("h"), "id").alias("key"))
    for most_words in (url_filter.MOST_WORDS, 100):
        found = url_filter.mark_listed(rows, listed, most_words).collect()
        assert len(found) == 6001 and all(r.listed == (r.key is not None and int(r.key[1:]) % 3 == 0) for r in found)


def test_url_rules(spark):
    cases = {"http://A.Example.ORG/es/1?x": ("example.org/es/", "block"), "https://x.org/": ("org/", "allow"), "http://com/fr/": ("com/fr/", "allow"),
             "http://telecom/fr/": (None, "allow"), "http://bad.net/": (None, "block"), None: (None, "allow"), "no scheme": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame([("bad.net",)], "host string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(cases.values())


def test_quality_rules_tell_shouting_from_prose(spark):
    prose = [(i, " ".join(f"word{(i * 7 + j * j) % 97}" for j in range(40 + i)), "a") for i in range(80)]
    shouts = [(100 + i, "BUY NOW!! " * (20 + i), "a") for i in range(80)]
    table = docs(spark, *prose, *shouts, (300, None, "a"))
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]] + [(5, None, 0)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(table, quality.learn_quality(table, labels)).select("doc.doc_id", "score").toPandas().set_index("doc_id").score
    assert (scored[60:80] > 0.5).all() and (scored.loc[160:179] < 0.5).all() and 0 <= scored[300] <= 1
    assert quality.learn_quality(table, labels.limit(0)).rules == ()
