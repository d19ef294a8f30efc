"""Find credentials in documents and tell live ones from widely copied examples.

Three kinds are found by their form: an assignment to a password-like name, a
cloud access key and a long hexadecimal string. Other long tokens that mix
letters and digits are only suspects: a real credential belongs to one owner,
while examples from manuals, hashes of shared files and asset names turn up
with many. So every candidate is hashed and the whole corpus is asked how many
owners and repositories hold it. Suspects of a single owner are added as
``owned`` spans; spans found by form always stay.

Null texts are empty. A null owner or repository counts as one of its own.
Repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.spans import SPAN_TYPE, by_position, find_spans
from glyphtext.session import land

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = rf"""{_NAME}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "owned"]
LEAST_SECRET = 8
#: A live credential has one owner, who may keep it in a few repositories.
MOST_OWNERS = 1
MOST_REPOSITORIES = 3
ACCESS = "AKIA[A-Z0-9]{12,}+"
HEX = "[0-9a-f]{32,}+"
#: Forms come first, so that a suspect is what they leave over.
_FORM_OR_SUSPECT = rf"{ASSIGNED}|{ACCESS}|{HEX}|(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{{20,}}+"


def _live_looking(value: Column) -> Column:
    """Letters and digits mixed, and at least ten different characters."""
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 10)


def secret_candidates(text: Column) -> Column:
    """Spans of all kinds, by position: array of (kind, start, end, digest), where the digest hides the secret itself."""
    secret = lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGNED, 1)).otherwise(s["value"])
    none = F.array().cast(SPAN_TYPE)
    suspect = lambda s: _live_looking(s["value"]) & ~s["value"].rlike(f"{ASSIGNED}|{ACCESS}|{HEX}")
    found = F.concat(
        F.when(text.contains("=") | text.contains(":"), F.filter(find_spans(text, "assign", ASSIGNED), lambda s: F.length(secret(s)) >= LEAST_SECRET)).otherwise(none),
        F.when(text.contains("AKIA"), find_spans(text, "access", ACCESS)).otherwise(none),
        find_spans(text, "hex", HEX),
        F.when(text.rlike("[0-9]"), F.filter(find_spans(text, "owned", _FORM_OR_SUSPECT), suspect)).otherwise(none),
    )
    return F.transform(by_position(found, KINDS), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(secret(s), 256).alias("digest")))


def ownership(candidates: DataFrame) -> DataFrame:
    """``owners`` and ``repositories`` of every digest, from rows of (digest, owner, repository)."""
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    return (
        candidates.groupBy("digest", name("owner").alias("owner"), name("repository").alias("repository")).agg(F.lit(1).alias("one"))
        .groupBy("digest", "owner").agg(F.sum("one").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """One row per document: doc_id, ``spans`` (kind, start, end, digest, live) by position.

    ``live`` is true where the corpus shows the value with one owner only.
    """
    rows = land(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        secret_candidates(F.col("text")).alias("found")), "secret_candidates")
    each = rows.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span"))
    owned = land(ownership(each.select("span.digest", "owner", "repository")), "secret_owners")
    live = (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)
    judged = each.select("row", "span", F.col("span.digest").alias("digest")).join(owned, "digest").withColumn("live", live)
    kept = judged.where((F.col("span.kind") != "owned") | F.col("live"))
    spans = kept.groupBy("row").agg(F.collect_list(F.struct("span.kind", "span.start", "span.end", "digest", "live")).alias("spans"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,digest:string,live:boolean>>")
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce(by_position(F.col("spans"), KINDS), empty).alias("spans"))
