"""File sources read small files that the tests write themselves."""

import json
import os
import zipfile

import pyarrow as pa

PING_HEADER = "MMSI,BaseDateTime,LAT,LON,SOG,COG,VesselType,VesselName\n"


def _write_bmp(path, rows):
    """A 24-bit BMP of the given rows of (r, g, b), top row first."""
    import struct

    h, w = len(rows), len(rows[0])
    row_size = (w * 3 + 3) // 4 * 4
    body = b""
    for row in reversed(rows):
        line = b"".join(bytes((b, g, r)) for r, g, b in row)
        body += line + b"\0" * (row_size - len(line))
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    with open(path, "wb") as f:
        f.write(header + info + body)


def test_image_folder_to_pixels(spark, scratch):
    # Made-up images for the test: a 3 x 2 colour picture, a 1 x 1 picture and a file that is not an image.
    from sitepulse.sources.images import image_pixels, scan_images

    folder = os.path.join(scratch, "photos", "2019")
    os.makedirs(folder)
    rows = [[(255, 0, 0), (0, 255, 0), (0, 0, 255)], [(10, 20, 30), (40, 50, 60), (70, 80, 90)]]
    _write_bmp(os.path.join(folder, "2019-1.bmp"), rows)
    _write_bmp(os.path.join(folder, "tiny.bmp"), [[(1, 2, 3)]])
    with open(os.path.join(folder, "broken.bmp"), "wb") as f:
        f.write(b"BM not really an image")
    images = scan_images(spark, os.path.join(scratch, "photos"))
    sizes = {r["image_id"]: (r["width"], r["height"], r["channels"]) for r in images.collect()}
    assert sizes == {"2019-1": (3, 2, 3), "tiny": (1, 1, 3)}
    px = {(r["image_id"], r["y"], r["x"]): (r["r"], r["g"], r["b"]) for r in image_pixels(images).collect()}
    assert len(px) == 7
    assert [px[("2019-1", y, x)] for y in range(2) for x in range(3)] == [c for row in rows for c in row]
    assert px[("tiny", 0, 0)] == (1, 2, 3)


def _write_gray_png(path, rows):
    """An 8-bit grayscale PNG of the given rows of values, top row first."""
    import struct
    import zlib

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    h, w = len(rows), len(rows[0])
    raw = b"".join(b"\0" + bytes(row) for row in rows)
    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0))
    png += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    with open(path, "wb") as f:
        f.write(png)


def test_gray_image_pixels_leave_g_and_b_empty(spark, scratch):
    # A made-up 2 x 2 grayscale picture for the test.
    from sitepulse.sources.images import image_pixels, scan_images

    folder = os.path.join(scratch, "gray")
    os.makedirs(folder)
    _write_gray_png(os.path.join(folder, "chip.png"), [[0, 100], [200, 255]])
    images = scan_images(spark, folder)
    assert [(r["width"], r["height"], r["channels"]) for r in images.collect()] == [(2, 2, 1)]
    px = {(r["y"], r["x"]): (r["r"], r["g"], r["b"]) for r in image_pixels(images).collect()}
    assert px == {(0, 0): (0, None, None), (0, 1): (100, None, None), (1, 0): (200, None, None), (1, 1): (255, None, None)}
