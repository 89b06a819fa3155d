"""Image collections in the Spark image-source layout, and detector boxes.

Images arrive as ``(photo_id, image struct<origin, height, width, nChannels,
mode, data>)`` with row-major bytes in B, G, R(, A) order. Unpacking bytes
is done with NumPy inside the task that holds the photo, so rows never carry
the whole blob past the decoding step; everything after that (grey levels,
masks, joins of boxes) is plain Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIXEL_SCHEMA = "photo_id long, y int, x int, r int, g int, b int, a int"
CROP_SCHEMA = "box_id long, photo_id long, cy int, cx int, r int, g int, b int"

# Integer luma weights for R, G and B scaled by 2^16, plus the rounding half.
LUMA_R, LUMA_G, LUMA_B, LUMA_HALF = 19595, 38470, 7471, 32768


def _image_columns(photos: DataFrame) -> DataFrame:
    return photos.select(
        "photo_id",
        F.col("image.height").alias("_h"),
        F.col("image.width").alias("_w"),
        F.col("image.nChannels").alias("_nc"),
        F.col("image.data").alias("_data"),
    )


SIZED = "_h > 0 and _w > 0 and _nc in (1, 3, 4)"
EXPECTED_BYTES = "bigint(_h) * _w * _nc"
FOUND_BYTES = "bigint(coalesce(octet_length(_data), 0))"


def usable(photos_flat: DataFrame) -> DataFrame:
    """Images that decoded: positive size, 1, 3 or 4 channels, and a byte for
    every channel of every pixel."""
    return photos_flat.filter(f"{SIZED} and {FOUND_BYTES} >= {EXPECTED_BYTES}")


def cut_short(photos: DataFrame) -> DataFrame:
    """Images whose data ends before their last pixel: ``(photo_id,
    expected_bytes, found_bytes)``. They cannot be unpacked."""
    short = _image_columns(photos).filter(f"{SIZED} and {FOUND_BYTES} < {EXPECTED_BYTES}")
    return short.selectExpr("photo_id", f"{EXPECTED_BYTES} as expected_bytes", f"{FOUND_BYTES} as found_bytes")


def _array(h: int, w: int, nc: int, data) -> np.ndarray | None:
    need = h * w * nc
    if data is None or len(data) < need:
        return None
    return np.frombuffer(bytes(data), dtype=np.uint8, count=need).reshape(h, w, nc)


def _rgba(img: np.ndarray):
    if img.shape[2] == 1:
        c = img[:, :, 0]
        return c, c, c, None
    a = img[:, :, 3] if img.shape[2] == 4 else None
    return img[:, :, 2], img[:, :, 1], img[:, :, 0], a


#: Pixels that a task turns into rows at a time.
PIXELS_AT_ONCE = 1 << 20


def _unpack_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pixel rows of image lines ``(photo_id, y, width, channels, bytes)``."""
    for batch in batches:
        widths, channels = (batch.column(c).to_numpy() for c in ("_w", "_nc"))
        for w, nc in sorted(set(zip(widths.tolist(), channels.tolist()))):
            same = np.flatnonzero((widths == w) & (channels == nc))
            for chunk in np.array_split(same, -(-len(same) * w // PIXELS_AT_ONCE)):
                lines = batch.column("_line").take(pa.array(chunk)).to_pylist()
                r, g, b, a = _rgba(np.frombuffer(b"".join(lines), np.uint8).reshape(len(lines), w, nc))
                owner = pa.array(np.repeat(chunk, w))
                levels = [pa.array(c.ravel().astype(np.int32)) for c in (r, g, b)]
                alpha = pa.nulls(len(owner), pa.int32()) if a is None else pa.array(a.ravel().astype(np.int32))
                x = pa.array(np.tile(np.arange(w, dtype=np.int32), len(lines)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("photo_id").take(owner), batch.column("_y").take(owner), x, *levels, alpha],
                    ["photo_id", "y", "x", "r", "g", "b", "a"],
                )


def decode_pixels(photos: DataFrame) -> DataFrame:
    """One row per pixel of every usable image: ``(photo_id, y, x, r, g, b,
    a)``; ``a`` is null without an alpha channel, and one-channel images give
    ``r = g = b``. Images are cut into lines where they are read, so nothing
    is shuffled and a task unpacks a few lines at a time."""
    line = F.col("_w") * F.col("_nc")
    lines = F.transform(
        F.sequence(F.lit(0), F.col("_h") - 1), lambda y: F.substring(F.col("_data"), y * line + 1, line)
    )
    # posexplode_outer: a plain posexplode would make the optimizer cut the lines twice.
    cut = usable(_image_columns(photos)).select(
        F.col("photo_id").cast("long").alias("photo_id"), F.posexplode_outer(lines).alias("_y", "_line"), "_w", "_nc"
    )
    return cut.mapInArrow(_unpack_lines, PIXEL_SCHEMA)


def grey(r: Column, g: Column, b: Column) -> Column:
    """Integer luma ``(19595 r + 38470 g + 7471 b + 32768) >> 16``, 0..255."""
    total = r * LUMA_R + g * LUMA_G + b * LUMA_B + LUMA_HALF
    return F.shiftright(total, 16).cast("int")


def grayscale(pixels: DataFrame) -> DataFrame:
    return pixels.select("photo_id", "y", "x", grey(F.col("r"), F.col("g"), F.col("b")).alias("grey"))


def background_mask(pixels: DataFrame, threshold: int = 250) -> DataFrame:
    """Alpha 0 where grey is strictly above ``threshold`` (near-white
    background), else 255; any alpha in the image is ignored."""
    g = grey(F.col("r"), F.col("g"), F.col("b"))
    alpha = F.when(g > threshold, 0).otherwise(255)
    return pixels.select("photo_id", "y", "x", "r", "g", "b", alpha.alias("alpha"))


def distinct_boxes(boxes: DataFrame) -> DataFrame:
    """Rows repeated under one ``box_id`` are one box."""
    return boxes.dropDuplicates(["box_id"])


def _crop(photos_pdf: pd.DataFrame, boxes_pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    if len(photos_pdf) and len(boxes_pdf):
        p = photos_pdf.iloc[0]
        img = _array(int(p["_h"]), int(p["_w"]), int(p["_nc"]), p["_data"])
        if img is not None:
            h, w = img.shape[:2]
            for box_id, bx, by, bw, bh in zip(boxes_pdf["box_id"], boxes_pdf["x"], boxes_pdf["y"], boxes_pdf["w"], boxes_pdf["h"]):
                x0, y0 = max(int(bx), 0), max(int(by), 0)
                x1, y1 = min(int(bx) + int(bw), w), min(int(by) + int(bh), h)
                if x1 <= x0 or y1 <= y0:
                    continue
                r, g, b, _ = _rgba(img[y0:y1, x0:x1])
                cy, cx = np.indices(r.shape)
                out.append(pd.DataFrame({
                    "box_id": box_id, "photo_id": p["photo_id"],
                    "cy": cy.ravel() + y0 - int(by), "cx": cx.ravel() + x0 - int(bx),
                    "r": r.ravel(), "g": g.ravel(), "b": b.ravel(),
                }))
    if not out:
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("box_id", "photo_id", "cy", "cx", "r", "g", "b")})
    return pd.concat(out, ignore_index=True)


def crop(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pixels inside each box, half-open ``[x, x + w) x [y, y + h)``, in box
    coordinates ``(cy, cx)``. Parts outside the image give nothing.

    Each photo meets its own boxes in one task (a co-grouping by photo), and
    only the boxed region of the image is unpacked.
    """
    flat = usable(_image_columns(photos))
    b = boxes.select("box_id", "photo_id", "x", "y", "w", "h").filter((F.col("w") > 0) & (F.col("h") > 0))
    return flat.groupBy("photo_id").cogroup(b.groupBy("photo_id")).applyInPandas(_crop, CROP_SCHEMA)


def absolute_boxes(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Image-coordinate corners of boxes given relative to a parent box of
    the same photo: ``x0 = px + x``, ``y0 = py + y``, ``x1 = x0 + w``,
    ``y1 = y0 + h`` (x1, y1 exclusive). Children without such a parent give
    no row."""
    p = parents.select(
        F.col("box_id").alias("_pid"), F.col("photo_id").alias("_pphoto"),
        F.col("x").alias("_px"), F.col("y").alias("_py"),
    )
    joined = children.join(
        p, (children["parent_id"] == p["_pid"]) & (children["photo_id"] == p["_pphoto"])
    )
    x0 = F.col("_px") + F.col("x")
    y0 = F.col("_py") + F.col("y")
    return joined.select(
        "box_id", "photo_id", "parent_id",
        x0.cast("int").alias("x0"), y0.cast("int").alias("y0"),
        (x0 + F.col("w")).cast("int").alias("x1"), (y0 + F.col("h")).cast("int").alias("y1"),
    )


GREY_FACTOR_SCHEMA = "photo_id long, sigma array<double>, vt array<double>"
GREY_APPROX_SCHEMA = "photo_id long, k int, y int, x int, v double"


def grey_array(img: np.ndarray) -> np.ndarray:
    """Grey levels of an unpacked image by the integer luma formula, as doubles."""
    r, g, b, _ = _rgba(img)
    total = r.astype(np.int64) * LUMA_R + g.astype(np.int64) * LUMA_G + b.astype(np.int64) * LUMA_B + LUMA_HALF
    return (total >> 16).astype(float)


def _factor_photos(pdf: pd.DataFrame) -> pd.DataFrame:
    ids, sigmas, vts = [], [], []
    for pid, h, w, nc, data in zip(pdf["photo_id"], pdf["_h"], pdf["_w"], pdf["_nc"], pdf["_data"]):
        img = _array(int(h), int(w), int(nc), data)
        if img is None:
            continue
        _, s, vt = np.linalg.svd(grey_array(img), full_matrices=False)
        ids.append(pid)
        sigmas.append(s)
        vts.append(vt.ravel())
    return pd.DataFrame({"photo_id": pd.Series(ids, dtype="int64"), "sigma": sigmas, "vt": vts})


def grey_factors(photos: DataFrame) -> DataFrame:
    """Singular values and right singular vectors of every usable photo's
    grey matrix (height x width, not centred): ``(photo_id, sigma, vt)``.

    A photo is one input row, so it is factored whole in the task that holds
    it; one group per photo keeps a task to one image at a time.
    """
    flat = usable(_image_columns(photos))
    return flat.groupBy("photo_id").applyInPandas(_factor_photos, GREY_FACTOR_SCHEMA)


def _rebuild_photo(ranks):
    def run(photo_pdf: pd.DataFrame, factor_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(photo_pdf) == 0 or len(factor_pdf) == 0:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("photo_id", "k", "y", "x")}).assign(v=pd.Series(dtype=float))
        p = photo_pdf.iloc[0]
        img = _array(int(p["_h"]), int(p["_w"]), int(p["_nc"]), p["_data"])
        a = grey_array(img)
        sigma = np.asarray(factor_pdf["sigma"].iloc[0], dtype=float)
        v = np.asarray(factor_pdf["vt"].iloc[0], dtype=float).reshape(len(sigma), a.shape[1]).T
        av = a @ v
        yy, xx = np.meshgrid(np.arange(a.shape[0]), np.arange(a.shape[1]), indexing="ij")
        frames = []
        for k in ranks:
            kk = min(k, len(sigma))
            approx = av[:, :kk] @ v[:, :kk].T
            frames.append(pd.DataFrame({"k": k, "y": yy.ravel(), "x": xx.ravel(), "v": approx.ravel()}))
        out = pd.concat(frames, ignore_index=True)
        out.insert(0, "photo_id", p["photo_id"])
        return out

    return run


def grey_low_rank(photos: DataFrame, factors: DataFrame, ranks) -> DataFrame:
    """Best rank-k approximations ``A V_k V_k^T`` of every photo's grey
    matrix, each photo meeting its own factors in one task."""
    flat = usable(_image_columns(photos))
    f = factors.select(F.col("photo_id").alias("photo_id"), "sigma", "vt")
    return flat.groupBy("photo_id").cogroup(f.groupBy("photo_id")).applyInPandas(
        _rebuild_photo(list(ranks)), GREY_APPROX_SCHEMA
    )


# Region detection: pixels darker than FACE_GREY form face regions, pixels
# darker than EYE_GREY inside a face form eye regions. Regions of fewer pixels are
# taken for noise; detect_regions takes other limits for other image sizes.
FACE_GREY = 200
EYE_GREY = 100
MIN_FACE_PIXELS = 200
MIN_EYE_PIXELS = 6
REGION_SCHEMA = "photo_id long, n int, parent_n int, kind string, x int, y int, w int, h int"


def regions(mask: np.ndarray, min_pixels: int) -> list[tuple[int, int, int, int]]:
    """Bounding boxes ``(x, y, w, h)`` of the 4-connected regions of ``mask``
    with at least ``min_pixels`` pixels, ordered by position.

    Each pixel starts with its own index as label; labels then take the
    smallest label among their neighbours, with pointer jumping, until
    nothing changes.
    """
    if not mask.any():
        return []
    h, w = mask.shape
    none = h * w
    label = np.where(mask, np.arange(none).reshape(h, w), none)
    while True:
        nxt = label.copy()
        nxt[1:, :] = np.minimum(nxt[1:, :], label[:-1, :])
        nxt[:-1, :] = np.minimum(nxt[:-1, :], label[1:, :])
        nxt[:, 1:] = np.minimum(nxt[:, 1:], label[:, :-1])
        nxt[:, :-1] = np.minimum(nxt[:, :-1], label[:, 1:])
        nxt = np.where(mask, nxt, none)
        flat = nxt.ravel()
        inside = flat < none
        flat[inside] = flat[flat[inside]]
        nxt = flat.reshape(h, w)
        if np.array_equal(nxt, label):
            break
        label = nxt
    ys, xs = np.nonzero(mask)
    ids, inverse, counts = np.unique(label[ys, xs], return_inverse=True, return_counts=True)
    boxes = []
    for k in np.nonzero(counts >= min_pixels)[0]:
        sel = inverse == k
        x0, x1, y0, y1 = xs[sel].min(), xs[sel].max(), ys[sel].min(), ys[sel].max()
        boxes.append((int(x0), int(y0), int(x1 - x0 + 1), int(y1 - y0 + 1)))
    return sorted(boxes, key=lambda b: (b[1], b[0]))


def _detect(face_grey: int, eye_grey: int, min_face_pixels: int, min_eye_pixels: int):
    def find(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for pid, h, w, nc, data in zip(pdf["photo_id"], pdf["_h"], pdf["_w"], pdf["_nc"], pdf["_data"]):
            img = _array(int(h), int(w), int(nc), data)
            if img is None:
                continue
            g = grey_array(img)
            n = 0
            for fx, fy, fw, fh in regions(g < face_grey, min_face_pixels):
                face_n = n
                rows.append((pid, face_n, None, "face", fx, fy, fw, fh))
                n += 1
                inner = g[fy:fy + fh, fx:fx + fw] < eye_grey
                for ex, ey, ew, eh in regions(inner, min_eye_pixels):
                    rows.append((pid, n, face_n, "eye", ex, ey, ew, eh))
                    n += 1
        out = pd.DataFrame(rows, columns=["photo_id", "n", "parent_n", "kind", "x", "y", "w", "h"])
        return out.astype({"photo_id": "int64", "n": "int32", "parent_n": "Int32", "x": "int32", "y": "int32", "w": "int32", "h": "int32"})

    return find


def detect_regions(
    photos: DataFrame,
    face_grey: int = FACE_GREY,
    eye_grey: int = EYE_GREY,
    min_face_pixels: int = MIN_FACE_PIXELS,
    min_eye_pixels: int = MIN_EYE_PIXELS,
) -> DataFrame:
    """Face boxes (dark regions on a light background, image coordinates) and
    eye boxes (darker regions inside a face, relative to its top-left corner)
    as ``(box_id, photo_id, parent_id, kind, x, y, w, h)``. Each photo is
    searched in the task that holds it; ids are derived from the photo and
    the region's number within it. A region counts when its pixels are darker
    than ``face_grey`` (``eye_grey``) and number at least ``min_face_pixels``
    (``min_eye_pixels``); 1 keeps every region."""
    flat = usable(_image_columns(photos))
    found = flat.groupBy("photo_id").applyInPandas(
        _detect(face_grey, eye_grey, min_face_pixels, min_eye_pixels), REGION_SCHEMA
    )
    return found.select(
        F.xxhash64("photo_id", "n").alias("box_id"),
        "photo_id",
        F.when(F.col("parent_n").isNotNull(), F.xxhash64("photo_id", "parent_n")).alias("parent_id"),
        "kind", "x", "y", "w", "h",
    )
