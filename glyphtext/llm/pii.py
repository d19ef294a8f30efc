"""Find personal data by its form, and by the words that introduce it.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised
by form. They are also seeds: the last word, two words and three words before each
seed form lexical patterns ("at", "me at", "call me at"), and every other token with
a digit that stands behind the same words is a possible identifier that no form
describes (a member number, a plate). Patterns and tokens make a graph. A pattern is trusted as far as the
tokens behind it are, counted against every place in the corpus where its words
occur at all; a token is trusted as far as the patterns before it are. Newly trusted
tokens are seeds in turn: the other words they stand behind become patterns too,
round after round, until no pattern is added. Tokens behind trusted patterns are
``context`` spans, and so is every other place of a token that mostly stands behind such patterns. Spans
found by form always stay.

Null texts are empty. Repeated rows each get their own result. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.row_marks import address, on_file, with_marks
from glyphtext.llm.spans import SPAN_TYPE, by_position, find_spans, let, replace_spans, running_starts, space_words
from glyphtext.operators.joins import join_bounded
from glyphtext.session import land

# Possessive repeats and the look-behinds keep the search linear on long runs of
# one character class; \G lets a match begin where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "context"]
_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"

ROUNDS = 3
#: Patterns have from one to this many words.
MOST_WORDS = 3
#: A pattern needs this many different trusted tokens, and this share of all places where its words occur.
LEAST_SUPPORT = 3
LEAST_TRUST = 0.5


def base_spans(text: Column) -> Column:
    """Spans of the four forms, by kind and then position."""
    digits = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    none = F.array().cast(SPAN_TYPE)
    has_digit = text.rlike("[0-9]")
    return F.concat(
        F.when(text.contains("@"), find_spans(text, "email", EMAIL)).otherwise(none),
        F.when(has_digit, F.concat(
            F.filter(find_spans(text, "ip", IP), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
            F.filter(find_spans(text, "card", CARD), lambda s: digits(s["value"]).between(13, 19) & F.call_function("luhn_check", F.regexp_replace(s["value"], "[^0-9]", ""))),
            F.filter(find_spans(text, "phone", PHONE), lambda s: digits(s["value"]).between(9, 15)),
        )).otherwise(none),
    )


def _entities(text: Column) -> Column:
    """Every token with a digit and every seed, with hashes of the one, two and three words before it as ``patterns``.

    Seeds come first in the search, so a phone number is one entity, not three tokens.
    Words of earlier entities count. Of a word that an entity begins inside, the part before it is a word.
    """
    found = find_spans(text, "context", f"{EMAIL}|{IP}|{PHONE}|[0-9](?:[\\x20-]?[0-9]){{12,}}+|{_TOKEN}")
    seed = lambda s: F.exists(base_spans(s["value"]), lambda b: F.lit(True))
    count = lambda t: F.size(space_words(t))
    # Entities end in a character that isn't white space, so what follows directly goes on with the same word.
    goes_on = lambda s: ((s["start"] > F.length(s["before"])) & s["before"].rlike(r"^[^\x20\x09-\x0D]")).cast("int")
    inside = lambda s: F.when(s["before"] == "", s["start"] > 0).otherwise(s["before"].rlike(r"[^\x20\x09-\x0D]\z")).cast("int")

    def placed(spans: Column, hashes: Column) -> Column:
        begun = F.transform(spans, lambda s: count(s["before"]) - goes_on(s) + count(s["value"]) - inside(s))

        def entity(s: Column, before: Column) -> Column:
            whole = before + count(s["before"]) - goes_on(s) - inside(s)
            part = F.when((inside(s) == 1) & (s["before"] != ""), F.array(F.xxhash64(F.element_at(space_words(F.lower(s["before"])), -1)))).otherwise(F.array().cast("array<bigint>"))
            first = F.greatest(whole - MOST_WORDS, F.lit(0))
            return F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(F.lower(s["value"])).alias("token"), seed(s).alias("seed"),
                let(F.concat(F.slice(hashes, first + 1, whole - first), part), lambda h: _phrases_to(h, F.size(h))).alias("patterns"))

        return let(running_starts(begun), lambda before: F.transform(spans, lambda s, i: entity(s, before[i])))

    return F.when(text.rlike("[0-9]") | text.contains("@"), let(found, lambda spans: let(_word_hashes(text), lambda hashes: placed(spans, hashes))))


def _word_hashes(text: Column) -> Column:
    return F.transform(space_words(F.lower(text)), lambda w: F.xxhash64(w))


def _phrases_to(hashes: Column, end: Column) -> Column:
    """(words, pattern) of the phrases of one to three words that end with the word number ``end``, counted from one."""
    phrase = lambda n: F.struct(F.lit(n).alias("words"), F.xxhash64(*[F.get(hashes, end - n + i) for i in range(n)]).alias("pattern"))
    return F.slice(F.array(*[phrase(n) for n in range(1, MOST_WORDS + 1)]), F.lit(1), F.least(end, F.lit(MOST_WORDS)))


def _phrases(text: Column) -> Column:
    """(words, pattern) of every phrase of one to three neighbouring words."""
    ends = lambda h: F.when(F.size(h) > 0, F.flatten(F.transform(F.sequence(F.lit(1), F.size(h)), lambda end: _phrases_to(h, end))))
    return let(_word_hashes(text), ends)


def trusted_patterns(entities: DataFrame, texts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns that introduce personal data, from rows of (patterns, token, seed) and all ``text``.

    The pattern-token graph holds one edge for each different pair, with its count. Patterns of one length are
    averaged for a token, and the length that trusts it most counts: short patterns are common and would outvote long ones.
    A pattern takes part once ``LEAST_SUPPORT`` trusted tokens stand behind it. There are ``rounds`` rounds, and more while patterns join.
    """
    edges = entities.select("token", "seed", F.inline("patterns")).groupBy("words", "pattern", "token").agg(F.max("seed").cast("double").alias("seed"), F.count("*").alias("n"))
    edges = land(edges, "pii_edges")
    # Only these can ever take part, so the texts are searched for phrases once.
    likely = land(edges.groupBy("pattern").agg(F.count("*").alias("tokens")).where(F.col("tokens") >= LEAST_SUPPORT).select("pattern"), "pii_patterns")
    count = likely.count()
    if not count:
        return likely
    places = join_bounded(texts.select(F.inline(_phrases(F.col("text")))), likely, "pattern", max_rows=count).groupBy("pattern").agg(F.count("*").alias("places"))
    # A phrase whose last word is always joined to what it introduces has no place of its own.
    graph = land(edges.join(likely.join(places, "pattern", "left"), "pattern"), "pii_graph")
    scores = graph.groupBy("token").agg(F.max("seed").alias("score"))
    joined, last, number = likely.limit(0), -1, 0
    while True:
        trust = graph.join(scores, "token").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("score")) / F.greatest(F.max("places"), F.sum("n"))).alias("trust"),
            F.sum((F.col("score") >= LEAST_TRUST).cast("int")).alias("support"))
        trust = trust.join(joined.select("pattern", F.lit(True).alias("before")), "pattern", "left")
        trust = land(trust.where((F.col("support") >= LEAST_SUPPORT) | F.col("before")).drop("before"), "pii_trust")
        joined, before, last, number = trust, last, trust.count(), number + 1
        if last == before and number > rounds:
            return trust.where((F.col("trust") >= LEAST_TRUST) & (F.col("support") >= LEAST_SUPPORT)).select("pattern")
        told = graph.join(trust, "pattern", "left").groupBy("token", "words").agg(F.max("seed").alias("seed"), F.avg("trust").alias("trust"))
        scores = land(told.groupBy("token").agg(F.greatest(F.max("seed"), F.max("trust")).alias("score")), "pii_scores")


def context_spans(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``row`` and its sorted ``told`` spans, where ``rows`` (row, entities) has any; ``texts`` has all texts they come from."""
    entities = rows.select("row", F.explode("entities").alias("e")).select("row", "e.*")
    patterns = land(trusted_patterns(entities, texts), "pii_trusted").withColumn("is_told", F.lit(1))
    behind = entities.where(~F.col("seed")).select("row", "start", "end", "token", F.explode_outer("patterns.pattern").alias("pattern"))
    behind = behind.join(patterns, "pattern", "left").groupBy("row", "start", "end", "token").agg(F.coalesce(F.max("is_told"), F.lit(0)).alias("is_told"))
    behind = land(behind, "pii_behind")
    known = behind.groupBy("token").agg(F.avg("is_told").alias("share")).where(F.col("share") >= LEAST_TRUST)
    marked = behind.join(known, "token", "left").where((F.col("is_told") == 1) | F.col("share").isNotNull())
    return land(marked.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("told")), "pii_context")


def _slim(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``spans`` (kind, start, end) by kind and then position."""
    rows = land(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _slim(base_spans(F.col("text"))).alias("base"), _entities(F.col("text")).alias("entities")), "pii_spans")
    spans = F.when(F.col("told").isNull(), F.col("base")).otherwise(F.concat("base", "told"))
    return rows.join(context_spans(rows, docs), "row", "left").select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with ``[KIND]`` in place of every span."""
    return replace_spans(text, by_position(spans, KINDS), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; where there is an ``n_chars`` column, it follows.

    Only texts with ``context`` spans are joined with them; all others are read and redacted in place.
    """
    docs = on_file(docs)
    told = context_spans(land(docs.select(address(docs).alias("row"), _entities(docs["text"]).alias("entities")), "pii_entities"), docs)
    marked = with_marks(docs, told.select("row.*"), "has_told")
    by_form = lambda: _slim(base_spans(F.col("doc.text")))
    plain = marked.where(~F.col("has_told")).select("doc", by_form().alias("spans"))
    joined = marked.where("has_told").join(told, F.col("address") == F.col("row")).select("doc", F.concat(by_form(), "told").alias("spans"))
    changed = F.size("spans") > 0
    shown = plain.unionAll(joined).select("doc", F.when(changed, redact(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text")).alias("text"), changed.alias("changed"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    return shown.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
