"""Near-duplicate search against all pairs, and archives against their contents."""

import hashlib
import random

import numpy as np

from glyphtext.llm import embedding_dedup, simhash, warc
from glyphtext.llm.components import connected_components


def groups(count, links):
    """Brute-force smallest reachable number of each node."""
    root = list(range(count))
    for _ in range(count):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)] + [(60, 60)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in range(50, 80)}


def test_close_fingerprints_are_linked_exactly(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE", 8)
    rng = random.Random(3)
    prints = [0]
    for _ in range(60):
        start = rng.getrandbits(64)
        prints += [start] + [start ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 4, 5, 6)]
    dense = rng.getrandbits(64)
    prints += [dense ^ (1 << a) ^ (1 << b) for a in range(8) for b in range(20, 28)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    want = groups(len(prints), [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4])
    found = rows.join(simhash.fingerprint_groups(rows), "fingerprint").select("doc_id", "component_id")
    assert dict(found.collect()) == dict(enumerate(want))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text, 0), (2, text.upper(), 0), (2, text.upper(), 0), (3, "other words here", 0), (4, None, 0), (5, "", 0)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text", "row"]
    assert simhash.drop_near_duplicates(kept.limit(0)).count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    vectors = [v + 0.03 * rng.normal(size=16) * k for v in base for k in range(5)] + [np.zeros(16)]
    rows = [(i, [float(x) for x in v], i % 2 if i % 9 else 0) for i, v in enumerate(vectors)]
    rows += [(500, None, 0), (501, [1.0, None] + [0.0] * 14, 0), (502, [float("nan")] * 16, 0), (503, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.stack(vectors[:-1]) / np.linalg.norm(vectors[:-1], axis=1)[:, None]
    links = [(a, b) for a in range(150) for b in range(a) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    root, count = groups(150, links), np.bincount(np.array(links).ravel(), minlength=150)
    for range_rows in (20, 8192):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(table, range_rows=range_rows).collect()}
        assert found == {i: (count[i], root[i], root[i] == i) for i in range(150)} | {i: (0, i, True) for i in (150, 500, 501, 502, 503)}


def test_archives_of_both_versions_become_warc_and_read_back(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\n\r\n" + b"WARC/1.1\r\n\r\n" * 100

    def arc(version):
        more, fields = (" 200 - - 0 a.arc", " Result-code Checksum Location Offset Filename") if version == 2 else ("", "")
        block = f"{version} 0 X\nURL IP-address Archive-date Content-type{fields} Archive-length\n".encode()
        out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain{more} {len(block)}\n".encode() + block
        for url, date in ((b"http://a.org/a b", b"19990102030405"), (b"http://b.org/", b"bad")):
            out += b"\n" + url + b" 1.2.3.4 " + date + b" text/html" + more.encode() + b" %d\n" % len(page) + page
        return out

    archives = spark.createDataFrame([("one", arc(1)), ("two", arc(2)), ("cut", arc(1)[:-5]), ("none", None)], "name string, content binary")
    records = warc.convert_archives(archives)
    by_place = {(r.archive, r.url): r for r in records.collect()}
    assert by_place["one", "http://a.org/a b"].date == "1999-01-02T03:04:05Z" and by_place["two", "http://b.org/"].date == "2001-02-03T04:05:06Z"
    assert sum(r.damaged for r in by_place.values()) == 1 and len(by_place) == 6
    path = f"file://{tmp_path}/warc"
    warc.write_warc(warc.mark_revisits(records.where("not damaged"), records.archive), path, records_per_file=2)
    back = warc.read_warc(spark, path).collect()
    payload = page[page.index(b"\r\n\r\n") + 4:]
    assert {(r.payload_bytes, r.payload_sha1, r.intact) for r in back} == {(len(payload), hashlib.sha1(payload).hexdigest(), True)}
    kept = [r for r in back if r.record_type == "response"]
    assert len(back) == 5 and len(kept) == 1 and {r.refers_to for r in back} == {None, kept[0].record_id}
