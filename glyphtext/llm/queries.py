"""The operators applied to whole tables.

Each job reads the tables it needs from ``<root>/<table>.parquet``, runs one
operator over all rows with production settings, and returns one row per input
document, page, vector or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphtext.llm import chat, decontamination, embedding_dedup, infilling, mixing, pii, quality, secret_scan, simhash, warc
from glyphtext.llm.byte_pairs import Tokenizer, tokenizer_file
from glyphtext.llm.spans import span_list
from glyphtext.session import land, read_table, run_dir


def _counts(spans: Column, kinds: list[str]) -> list[Column]:
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind))
    return [count(k).cast("long").alias(f"n_{k}") for k in kinds]


def _digest(spans: Column, kinds: list[str]) -> Column:
    return F.sha2(span_list(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    sizes = land(mixing.measured(read_table(spark, root, "documents")).select("doc.doc_id", "source", "size", "key"), "mix_sizes")
    mixed = mixing.with_copies(sizes, mixing.mixing_plan(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and how many of them look live. A source's part in one language counts as a repository."""
    docs = read_table(spark, root, "documents").withColumn("repository", F.concat_ws("/", "source", "lang"))
    spans, live = F.col("spans"), lambda s: s["live"]
    return secret_scan.find_secrets(docs, repository="repository").select(
        "doc_id", *_counts(spans, secret_scan.BASE_KINDS), _digest(spans, secret_scan.BASE_KINDS).alias("base_sha256"),
        span_list(spans).alias("spans"), F.size(F.filter(spans, live)).cast("long").alias("n_live"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    spans = F.col("spans")
    return pii.find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *_counts(spans, pii.BASE_KINDS), _digest(spans, pii.BASE_KINDS).alias("base_sha256"), span_list(spans).alias("spans"))


def text_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def _held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels of those that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = quality.learn_quality(docs, read_table(spark, root, "labels").where(~_held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs.select("doc_id", "text"), model).select("doc.doc_id", "score")
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near copies and its group."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def _page_id(head: str) -> Column:
    """The page number that the crawler left in the HTTP header."""
    return F.regexp_extract(F.col(head).cast("string"), r"\r\nX-Page-Id: (-?[0-9]+)\r\n", 1).try_cast("long")


def converted_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """ARC archives converted to WARC files, as those files say when read back: one row per record.

    Of equal payloads, the latest page is kept and the others refer to it.
    """
    records = land(warc.convert_archives(archives), "arc_records")
    path = run_dir(spark, "warc")
    warc.write_warc(warc.mark_revisits(records, _page_id("head")), path)
    return warc.read_warc(spark, path).select(_page_id("head").alias("page_id"), "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type",
        _page_id("kept_head").alias("refers_to"), "record_id", "url", "date", "intact")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: digests of all turns and of the text under the loss mask.

    ``turns`` has conv_id, turn, role and text.
    """
    chats = chat.format_chats(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    back = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss")).alias("masked"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as an example for filling in the middle: where it is cut, and digests of the example and of the text restored from it."""
    examples = infilling.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text, 256)
    return examples.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                           digest(infilling.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as tokens of a public vocabulary: their number, and digests of the token numbers and of the text decoded from them."""
    tokenizer = Tokenizer(spark, vocabulary or tokenizer_file())
    encoded = read_table(spark, root, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))
