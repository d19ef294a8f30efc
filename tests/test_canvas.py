"""Canvas uploads: decoding, triage, ink check, crop-and-resample and inversion on built payloads."""

import datetime as dt

import numpy as np
import pytest

from glyphtext.functions import png as P
from glyphtext.functions.resample import crop_fit, lanczos
from glyphtext.operators import canvas as CV

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _uploads(spark, rows):
    schema = "upload_id string, session_id string, sent_at timestamp, received_at timestamp, data_url string"
    data = [(u, "s1", T0, T0 + dt.timedelta(seconds=k), url) for u, k, url in rows]
    return spark.createDataFrame(data, schema)


def _url(pixels, colour=2, filter_type=0):
    return P.data_url(P.encode_png(pixels, colour, filter_type))


def test_luma_of_primaries_and_grey_levels():
    rgb = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [10, 20, 30]]], dtype=np.uint8)
    status, grey = P.decode_payload(_url(rgb))
    assert status == "readable"
    assert grey.tolist() == [[76, 150, 29, (19595 * 10 + 38470 * 20 + 7471 * 30 + 32768) >> 16]]
    levels = np.arange(12, dtype=np.uint8).reshape(3, 4) * 20
    assert P.decode_payload(_url(levels, colour=0))[1].tolist() == levels.tolist()


@pytest.mark.parametrize("filter_type", [0, 1, 2, 3, 4])
def test_every_scanline_filter_decodes_the_same(filter_type):
    rng = np.random.default_rng(filter_type)
    img = rng.integers(0, 256, size=(9, 7, 3), dtype=np.uint8)
    _, grey = P.decode_payload(_url(img, filter_type=filter_type))
    px = img.astype(int)
    want = (19595 * px[..., 0] + 38470 * px[..., 1] + 7471 * px[..., 2] + 32768) >> 16
    assert grey.tolist() == want.tolist()


def test_payload_statuses():
    good = _url(np.full((4, 5, 3), 255, dtype=np.uint8))
    assert P.decode_payload(None)[0] == "empty"
    assert P.decode_payload("")[0] == "empty"
    assert P.decode_payload("   ")[0] == "unreadable"
    assert P.decode_payload("no comma here")[0] == "unreadable"
    assert P.decode_payload("data:image/png;base64,@@not*base64%%")[0] == "unreadable"
    assert P.decode_payload(good[:-12])[0] == "unreadable"
    # Characters outside the base64 alphabet are skipped, as lenient base64 decoding does.
    assert P.decode_payload("x," + good.split(",", 1)[1][:8] + "\n" + good.split(",", 1)[1][8:])[0] == "readable"
    assert P.decode_payload(good)[0] == "readable"
    # Only the first comma separates the header.
    assert P.decode_payload("," + good.split(",", 1)[1])[0] == "readable"


def test_triage_keeps_the_earliest_copy(spark):
    white = _url(np.full((6, 8, 3), 255, dtype=np.uint8))
    df = _uploads(spark, [("a", 5, white), ("a", 1, ""), ("b", 0, white), ("c", 0, None), ("d", 0, "junk")])
    got = {r.upload_id: (r.status, r.height, r.width) for r in CV.triage(CV.first_arrivals(df)).collect()}
    assert got == {"a": ("empty", None, None), "b": ("readable", 6, 8), "c": ("empty", None, None),
                   "d": ("unreadable", None, None)}


@pytest.mark.parametrize("ink,blank", [(881, True), (882, False)])
def test_blank_threshold(spark, ink, blank):
    img = np.full(420 * 420, 255, dtype=np.uint8)
    img[:ink] = 0
    df = _uploads(spark, [("u", 0, _url(img.reshape(420, 420), colour=0))])
    row = CV.blank_filter(CV.grayscale(CV.first_arrivals(df))).collect()[0]
    assert (row.dark, row.total, row.blank) == (ink, 420 * 420, blank)


def test_decoded_pictures_leave_a_task_in_small_batches():
    import pyarrow as pa
    white = _url(np.full((1000, 1000), 255, dtype=np.uint8), colour=0)
    urls = [white] * 10 + ["junk", None]
    ids = [f"u{k}" for k in range(len(urls))]
    batches = list(CV._decode(iter([pa.RecordBatch.from_pydict({"upload_id": ids, "data_url": urls})])))
    assert max(len(b.column("grey").flatten()) for b in batches) <= CV.PIXELS_PER_BATCH
    rows = pa.Table.from_batches(batches).drop_columns("grey").to_pydict()
    assert rows["upload_id"] == ids
    assert rows["status"] == ["readable"] * 10 + ["unreadable", "empty"]
    assert rows["height"] == rows["width"] == [1000] * 10 + [None] * 2
    assert sum(b.column("grey").null_count for b in batches) == 2


def test_auto_invert_at_and_above_half(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("half", [0, 255]), ("light", [0, 255, 255]), ("dark", [0, 0, 255])],
                               "upload_id string, grey array<smallint>")
    inverted, pixels = CV.auto_invert(F.col("grey"))
    got = {r.upload_id: (r.inverted, r.pixels) for r in df.select("upload_id", inverted.alias("inverted"),
                                                                    pixels.alias("pixels")).collect()}
    assert got["half"] == (False, [0.0, 1.0])
    assert got["light"] == (True, [1.0, 0.0, 0.0])
    assert got["dark"] == (False, [0.0, 0.0, 1.0])


def _slow_resample(grey, size=28):
    """Brute force of the same separable antialiased Lanczos rule, one output sample at a time."""
    h, w = grey.shape
    side = min(h, w)
    top, left = (h - side) // 2, (w - side) // 2

    def taps(n, start):
        scale = side / size
        fs = max(scale, 1.0)
        out = []
        for o in range(size):
            c = start + (o + 0.5) * scale
            lo, hi = max(int(c - 3 * fs + 0.5), 0), min(int(c + 3 * fs + 0.5), n)
            k = {x: float(lanczos((x - c + 0.5) / fs)) for x in range(lo, hi)}
            s = sum(k.values())
            out.append({x: v / s for x, v in k.items()})
        return out

    tx, ty = taps(w, left), taps(h, top)
    mid = np.zeros((h, size))
    for y in range(h):
        for o, k in enumerate(tx):
            mid[y, o] = min(255, max(0, np.floor(sum(grey[y, x] * v for x, v in k.items()) + 0.5)))
    out = np.zeros((size, size), dtype=int)
    for o, k in enumerate(ty):
        for x in range(size):
            out[o, x] = min(255, max(0, np.floor(sum(mid[y, x] * v for y, v in k.items()) + 0.5)))
    return out


def test_crop_fit_matches_brute_force_and_keeps_uniform():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(50, 64)).astype(np.int16)
    assert crop_fit(img).tolist() == _slow_resample(img).tolist()
    assert set(crop_fit(np.full((420, 420), 37, dtype=np.int16)).reshape(-1).tolist()) == {37}
    # Upscaling a small image works too.
    small = rng.integers(0, 256, size=(10, 12)).astype(np.int16)
    assert crop_fit(small).tolist() == _slow_resample(small).tolist()


def test_crop_fit_table_shapes(spark):
    wide = np.full((48, 64, 3), 255, dtype=np.uint8)
    wide[:, :2] = 0  # ink only in the cropped-away margin, beyond the filter reach
    df = _uploads(spark, [("w", 0, _url(wide))])
    row = CV.crop_fit(CV.grayscale(CV.first_arrivals(df))).collect()[0]
    assert len(row.pixels) == 784 and set(row.pixels) == {255}


def test_canvas_jobs_on_odd_tables(spark, odd):
    from glyphtext.plans import canvas_jobs as C
    tri = C.payload_triage_table(spark, odd).toPandas()
    assert tri.upload_id.is_unique
    assert set(tri.status) <= {"empty", "unreadable", "readable"}
    assert tri.loc[tri.status != "readable", "height"].isna().all()
    grey = C.grayscale_table(spark, odd).toPandas()
    assert len(grey) == (tri.status == "readable").sum()
    assert all(len(g) == h * w for g, h, w in zip(grey.grey, grey.height, grey.width))


def test_uploads_are_dealt_to_tasks_by_number(spark, odd, monkeypatch):
    from glyphtext.operators import canvas
    from glyphtext.plans import canvas_jobs
    monkeypatch.setattr(canvas, "UPLOADS_PER_TASK", 5)
    uploads = spark.read.parquet(f"{odd}/canvas_uploads.parquet")
    arrivals = canvas_jobs._arrivals(spark, odd)
    assert arrivals.rdd.getNumPartitions() == 1 + uploads.count() // 5
    assert arrivals.count() == uploads.select("upload_id").distinct().count()
