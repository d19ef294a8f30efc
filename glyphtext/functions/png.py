"""PNG payload decoding into 8-bit grey levels, used inside Arrow-batched UDFs.

Only the standard library (zlib, base64) and numpy are needed, so executors
need no imaging package. Supported: bit depths 1, 2, 4, 8 and 16; grey, RGB,
palette, grey+alpha and RGBA colour types; all five scanline filters; Adam7
interlacing. Alpha is dropped, as when an image is converted to RGB.
"""

from __future__ import annotations

import base64
import binascii
import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# Adam7 passes as (row start, column start, row step, column step).
ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]

# Fixed-point luma weights of ITU-R 601 (R, G, B) over 2**16, with rounding.
LUMA_WEIGHTS = (19595, 38470, 7471)


class PngError(ValueError):
    """The bytes are not a PNG image this decoder can read."""


def payload_bytes(data_url: str | None) -> bytes | None:
    """Bytes of the base64 text after the first comma; None when there is no comma or it is not base64."""
    if data_url is None or "," not in data_url:
        return None
    try:
        return base64.b64decode(data_url.split(",", 1)[1])
    except (binascii.Error, ValueError):
        return None


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PngError("missing signature")
    pos = 8
    while pos + 8 <= len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if len(body) != n:
            raise PngError("truncated chunk")
        yield kind, body
        pos += 12 + n
        if kind == b"IEND":
            return
    raise PngError("missing IEND")


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters; ``raw`` holds ``rows`` lines of ``1 + stride`` bytes."""
    lines = raw.reshape(rows, stride + 1)
    kinds = lines[:, 0]
    data = lines[:, 1:].astype(np.int32)
    out = np.zeros((rows, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for r in range(rows):
        cur = data[r]
        kind = kinds[r]
        if kind == 0:
            row = cur
        elif kind == 1:
            row = cur.copy()
            for c in range(bpp):
                row[c::bpp] = np.cumsum(cur[c::bpp]) & 0xFF
        elif kind == 2:
            row = (cur + prev) & 0xFF
        elif kind in (3, 4):
            row = cur.copy()
            for i in range(stride):
                a = row[i - bpp] if i >= bpp else 0
                b = prev[i]
                if kind == 3:
                    row[i] = (row[i] + ((a + b) >> 1)) & 0xFF
                else:
                    c = prev[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                    row[i] = (row[i] + pred) & 0xFF
        else:
            raise PngError("bad filter type")
        out[r] = row
        prev = row
    return out


def _samples(lines: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Per-pixel samples ``(rows, width, channels)`` from unfiltered scanlines."""
    rows = lines.shape[0]
    if depth == 8:
        return lines.reshape(rows, -1)[:, :width * channels].reshape(rows, width, channels)
    if depth == 16:
        pairs = lines.reshape(rows, -1)[:, :width * channels * 2].reshape(rows, width, channels, 2)
        return pairs[..., 0] * 256 + pairs[..., 1]
    bits = np.unpackbits(lines.astype(np.uint8), axis=1).reshape(rows, -1, depth)
    weights = 1 << np.arange(depth - 1, -1, -1)
    return (bits * weights).sum(axis=2)[:, :width].reshape(rows, width, 1)


def decode_grey(data: bytes) -> np.ndarray:
    """Decode PNG bytes to an ``(height, width)`` uint8 array of grey levels."""
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise PngError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3).astype(np.int64)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise PngError("missing header or data")
    width, height, depth, colour, _, _, interlace = header
    if colour not in CHANNELS or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise PngError("unsupported format")
    if colour == 3 and palette is None:
        raise PngError("palette image without palette")
    channels = CHANNELS[colour]
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise PngError("bad compressed data") from exc
    bpp = max(1, depth * channels // 8)

    def read_pass(offset, rows, cols):
        stride = (cols * channels * depth + 7) // 8
        size = rows * (stride + 1)
        if offset + size > len(raw):
            raise PngError("truncated image data")
        lines = _unfilter(raw[offset:offset + size], rows, stride, bpp)
        return _samples(lines, cols, depth, channels), offset + size

    if interlace == 0:
        pix, _ = read_pass(0, height, width)
    elif interlace == 1:
        pix = np.zeros((height, width, channels), dtype=np.int64)
        offset = 0
        for r0, c0, dr, dc in ADAM7:
            rows = (height - r0 + dr - 1) // dr if height > r0 else 0
            cols = (width - c0 + dc - 1) // dc if width > c0 else 0
            if rows == 0 or cols == 0:
                continue
            part, offset = read_pass(offset, rows, cols)
            pix[r0::dr, c0::dc] = part
    else:
        raise PngError("unknown interlace method")
    pix = pix.astype(np.int64)

    if colour == 3:
        index = pix[..., 0]
        if index.max(initial=0) >= len(palette):
            raise PngError("palette index out of range")
        rgb = palette[index]
    elif colour in (0, 4):
        grey = pix[..., 0]
        if depth == 16:
            return (grey >> 8).astype(np.uint8)
        return (grey * (255 // ((1 << depth) - 1))).astype(np.uint8)
    else:
        rgb = pix[..., :3] >> 8 if depth == 16 else pix[..., :3]
    r, g, b = rgb[..., 0], rgb[..., 1], rgb[..., 2]
    wr, wg, wb = LUMA_WEIGHTS
    return ((wr * r + wg * g + wb * b + 32768) >> 16).astype(np.uint8)


def decode_payload(data_url: str | None) -> tuple[str, np.ndarray | None]:
    """``(status, grey)``: status is ``empty``, ``unreadable`` or ``readable``."""
    if data_url is None or data_url == "":
        return "empty", None
    data = payload_bytes(data_url)
    if data is None:
        return "unreadable", None
    try:
        return "readable", decode_grey(data)
    except (PngError, ValueError, IndexError, struct.error):
        return "unreadable", None


def encode_png(pixels: np.ndarray, colour: int = 2, filter_type: int = 0) -> bytes:
    """Encode an 8-bit ``(h, w)`` or ``(h, w, c)`` array as PNG with one filter type on every line."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[..., None]
    h, w, c = arr.shape
    rows = arr.reshape(h, w * c).astype(np.int32)
    bpp = c
    lines = []
    prev = np.zeros(w * c, dtype=np.int32)
    for r in range(h):
        cur = rows[r]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), cur[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if filter_type == 0:
            f = cur
        elif filter_type == 1:
            f = cur - left
        elif filter_type == 2:
            f = cur - prev
        elif filter_type == 3:
            f = cur - ((left + prev) >> 1)
        else:
            p = left + prev - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prev), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            f = cur - pred
        lines.append(bytes([filter_type]) + (f & 0xFF).astype(np.uint8).tobytes())
        prev = cur

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(b"".join(lines))) + chunk(b"IEND", b"")


def data_url(png: bytes) -> str:
    return "data:image/png;base64," + base64.b64encode(png).decode("ascii")
