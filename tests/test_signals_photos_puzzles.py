from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql
from verst.operators import checks, pixels, signals
from verst.plans import photos, puzzles, quality
from verst.plans import signals as signal_jobs
from verst.plans.puzzles_sql import PHOTOS_SQL, PUZZLES_SQL, QUALITY_SQL
from verst.plans.signals_sql import SIGNALS_SQL

CLASSIC = "530070000600195000098000060800060003400803001700020006060000280000419005000080079"


def _samples(spark, rows):
    return spark.createDataFrame(rows, "signal_id long, idx long, amp float, sr int")


def test_vad_small_case(spark):
    amps = [0.0, 0.0, 0.5, -0.5, 1.0, -1.0, 0.25]
    rows = [(1, i, a, 4) for i, a in enumerate(amps)] + [(1, 3, -0.5, 4)]  # one repeated sample
    got = sorted((r.frame, r.energy, r.label) for r in signals.detect_activity(_samples(spark, rows), 0.5, 0.01).collect())
    assert got == [(0, 0.0, 0), (1, 0.5, 1), (2, 1.0, 1)]
    higher = sorted((r.frame, r.label) for r in signals.detect_activity(_samples(spark, rows), 0.5, 0.5).collect())
    assert higher == [(0, 0), (1, 0), (2, 1)]


def test_vad_flat_and_short_signals(spark):
    flat = [(2, i, 0.25, 4) for i in range(4)]
    short = [(3, 0, 0.5, 4)]
    got = {(r.signal_id, r.frame): (r.energy, r.label) for r in signals.detect_activity(_samples(spark, flat + short), 0.5).collect()}
    assert got == {(2, 0): (None, 0), (2, 1): (None, 0)}


def test_frame_size_truncates_the_double_product(spark):
    df = spark.createDataFrame([(22050,), (16000,), (100,)], "sr int")
    got = [r.n for r in df.select(signals.frame_size(0.03).alias("n")).collect()]
    assert got == [661, 480, 3]


def test_active_share_law(spark, small_root):
    rows = signal_jobs.active_frame_share(spark, small_root).collect()
    by = {}
    for r in rows:
        by.setdefault(r.signal_id, {})[r.threshold] = r.n_active
    assert all(v[0.04] <= v[0.01] for v in by.values())


def _numpy_pixels(spark, root):
    out = {}
    for p in spark.read.parquet(f"{root}/photos.parquet").collect():
        im = p.image
        if im.height <= 0 or im.width <= 0 or im.nChannels not in (1, 3, 4):
            continue
        a = np.frombuffer(bytes(im.data), dtype=np.uint8).reshape(im.height, im.width, im.nChannels)
        out[p.photo_id] = a
    return out


def test_decode_matches_numpy(spark, odd_root):
    imgs = _numpy_pixels(spark, odd_root)
    got = photos.decode_photo_pixels(spark, odd_root).collect()
    assert len(got) == sum(a.shape[0] * a.shape[1] for a in imgs.values())
    for r in got[:: max(1, len(got) // 5000)]:
        a = imgs[r.photo_id][r.y, r.x]
        if len(a) == 1:
            assert (r.r, r.g, r.b, r.a) == (a[0], a[0], a[0], None)
        else:
            assert (r.r, r.g, r.b) == (a[2], a[1], a[0])
            assert r.a == (a[3] if len(a) == 4 else None)


def test_grey_and_alpha_examples(spark):
    df = spark.createDataFrame([(1, 0, i, *c, None) for i, c in enumerate([(10, 200, 30), (250, 250, 250), (251, 251, 251)])], pixels.PIXEL_SCHEMA)
    assert [r.grey for r in pixels.grayscale(df).orderBy("x").collect()] == [124, 250, 251]
    assert [r.alpha for r in pixels.background_mask(df).orderBy("x").collect()] == [255, 255, 0]


def test_crop_matches_brute_force(spark, odd_root):
    imgs = _numpy_pixels(spark, odd_root)
    faces = photos.boxes(spark, odd_root).filter(F.col("kind") == "face").collect()
    got = {(r.box_id, r.cy, r.cx): (r.r, r.g, r.b) for r in photos.crop_face_pixels(spark, odd_root).collect()}
    expected = {}
    for f in faces:
        if f.photo_id not in imgs or f.w <= 0 or f.h <= 0:
            continue
        a = imgs[f.photo_id]
        for y in range(max(f.y, 0), min(f.y + f.h, a.shape[0])):
            for x in range(max(f.x, 0), min(f.x + f.w, a.shape[1])):
                px = a[y, x]
                rgb = (px[0], px[0], px[0]) if len(px) == 1 else (px[2], px[1], px[0])
                expected[(f.box_id, y - f.y, x - f.x)] = tuple(int(v) for v in rgb)
    assert got == expected


def test_eye_box_example(spark):
    b = spark.createDataFrame(
        [(1, 9, None, "face", 10, 20, 50, 50), (2, 9, 1, "eye", 5, 6, 7, 8), (3, 8, 1, "eye", 1, 1, 1, 1), (4, 9, 99, "eye", 1, 1, 1, 1)],
        "box_id long, photo_id long, parent_id long, kind string, x int, y int, w int, h int",
    )
    got = [tuple(r) for r in pixels.absolute_boxes(b.filter("kind = 'eye'"), b.filter("kind = 'face'")).collect()]
    assert got == [(2, 9, 1, 15, 26, 22, 34)]


def test_photo_low_rank_full_rank_returns_grey(spark, small_root):
    approx = photos.photo_low_rank_approximation(spark, small_root)
    grey = {(r.photo_id, r.y, r.x): r.grey for r in photos.grayscale_pixels(spark, small_root).collect()}
    imgs = _numpy_pixels(spark, small_root)
    got = approx.collect()
    assert len(got) == 5 * len(grey)
    for r in got:
        h, w = imgs[r.photo_id].shape[:2]
        if r.k >= min(h, w):
            assert abs(r.v - grey[(r.photo_id, r.y, r.x)]) < 1e-6
    pid = sorted(imgs)[0]
    h, w = imgs[pid].shape[:2]
    a = np.array([[grey[(pid, y, x)] for x in range(w)] for y in range(h)], dtype=float)
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    best = u[:, :10] @ np.diag(s[:10]) @ vt[:10]
    mine = {(r.y, r.x): r.v for r in got if r.photo_id == pid and r.k == 10}
    assert max(abs(mine[(y, x)] - best[y, x]) for y in range(h) for x in range(w)) < 1e-6 * s[0]


def test_classic_board_checks(spark):
    grids = spark.createDataFrame([(1, CLASSIC, CLASSIC)], "grid_id long, puzzle string, solution string")
    cells = checks.grid_cells(grids, "puzzle")
    assert cells.count() == 81 and cells.filter("v <> 0").count() == 30
    valid = checks.check_distinct(cells, "grid_id", checks.sudoku_groupings()).first().valid
    assert valid is False
    assert checks.flag_conflicts(cells, "grid_id", checks.sudoku_groupings()).filter("conflict").count() == 0


def test_blanked_valid_grid_passes_unless_domain(spark):
    solved = checks.solve_text(CLASSIC)
    blanked = "0" + solved[1:]
    grids = spark.createDataFrame([(1, blanked)], "grid_id long, puzzle string")
    cells = checks.grid_cells(grids, "puzzle")
    assert checks.check_distinct(cells, "grid_id", checks.sudoku_groupings()).first().valid is True
    assert checks.check_distinct(cells, "grid_id", checks.sudoku_groupings(), domain=range(1, 10)).first().valid is False


def _is_completion(puzzle: str, solved: str) -> bool:
    if len(solved) != 81 or any(p != "0" and p != s for p, s in zip(puzzle, solved)):
        return False
    g = [[int(solved[r * 9 + c]) for c in range(9)] for r in range(9)]
    units = [g[r] for r in range(9)] + [[g[r][c] for r in range(9)] for c in range(9)]
    units += [[g[r][c] for r in range(br, br + 3) for c in range(bc, bc + 3)] for br in (0, 3, 6) for bc in (0, 3, 6)]
    return all(sorted(u) == list(range(1, 10)) for u in units)


def test_solver_cases():
    assert _is_completion(CLASSIC, checks.solve_text(CLASSIC))
    empty = "0" * 81
    assert _is_completion(empty, checks.solve_text(empty))
    two = "1" + "0" * 79 + "2"
    assert _is_completion(two, checks.solve_text(two))
    clash = "11" + "0" * 79
    assert checks.solve_text(clash) is None


def test_solve_job_gives_completions(spark, small_root):
    grids = {r.grid_id: r.puzzle for r in puzzles.payloads(spark, small_root).collect()}
    for r in puzzles.solve_sudoku_puzzles(spark, small_root).collect():
        if r.solvable:
            assert _is_completion(grids[r.grid_id], r.solved)
        else:
            assert r.solved is None


def test_invalid_payloads_are_quarantined(spark):
    # Payloads made up for the test: good, puzzle-only, dots, truncated, extra keys.
    rows = [
        (1, '{"puzzle": "%s", "solution": "%s"}' % (CLASSIC, CLASSIC)),
        (2, '{"puzzle": "%s"}' % CLASSIC),
        (3, '{"puzzle": "%s", "solution": "%s"}' % (CLASSIC.replace("0", "."), CLASSIC)),
        (4, '{"puzzle": "%s", "solu' % CLASSIC),
        (5, ' {\n "solution" : "%s", "puzzle" : "%s", "x": 1}\n' % (CLASSIC, CLASSIC)),
        (6, None),
        (7, '{"puzzle": "%s", "solution": "%s"}' % (CLASSIC[:80], CLASSIC)),
    ]
    df = spark.createDataFrame(rows, "grid_id long, payload string")
    valid = sorted(r.grid_id for r in checks.parse_payloads(df).filter("valid").collect())
    assert valid == [1, 5]


@pytest.mark.parametrize(
    "module,name,sql",
    [(signal_jobs, n, s) for n, s in SIGNALS_SQL.items()]
    + [(puzzles, n, s) for n, s in PUZZLES_SQL.items()]
    + [(quality, n, s) for n, s in QUALITY_SQL.items()]
    + [(photos, n, s) for n, s in PHOTOS_SQL.items()],
)
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_jobs_match_reference_sql(spark, request, module, name, sql, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(module, name)(spark, root), root, sql, rel=1e-9, abs_=1e-9)


def test_grey_and_mask_match_numpy_on_real_photos(spark, odd_root):
    imgs = _numpy_pixels(spark, odd_root)
    greys = {(r.photo_id, r.y, r.x): r.grey for r in photos.grayscale_pixels(spark, odd_root).collect()}
    masks = {(r.photo_id, r.y, r.x): r.alpha for r in photos.background_alpha_mask(spark, odd_root).collect()}
    for pid, a in imgs.items():
        bgr = a.astype(np.int64)
        if a.shape[2] == 1:
            r = g = b = bgr[:, :, 0]
        else:
            b, g, r = bgr[:, :, 0], bgr[:, :, 1], bgr[:, :, 2]
        expected = (19595 * r + 38470 * g + 7471 * b + 32768) >> 16
        for y in range(0, a.shape[0], 7):
            for x in range(0, a.shape[1], 5):
                assert greys[(pid, y, x)] == expected[y, x]
                assert masks[(pid, y, x)] == (0 if expected[y, x] > 250 else 255)


def test_regions_use_four_connectivity():
    mask = np.zeros((6, 6), dtype=bool)
    mask[0:3, 0] = True
    mask[2, 0:3] = True          # an L shape: one region
    mask[4, 4] = mask[5, 5] = True  # diagonal neighbours: two regions
    assert pixels.regions(mask, 1) == [(0, 0, 3, 3), (4, 4, 1, 1), (5, 5, 1, 1)]
    assert pixels.regions(mask, 2) == [(0, 0, 3, 3)]


def test_detector_finds_a_face_and_its_eyes(spark):
    # A made-up image: white background, a grey face, two dark eyes.
    img = np.full((60, 80, 3), 250, dtype=np.uint8)
    img[12:52, 10:40] = 170
    img[20:24, 15:21] = 40
    img[20:24, 28:34] = 40
    image = ("made-up", 60, 80, 3, 16, bytearray(img.tobytes()))
    photos_df = spark.createDataFrame(
        [(7, image)],
        "photo_id long, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>",
    )
    found = pixels.detect_regions(photos_df).collect()
    faces = [r for r in found if r.kind == "face"]
    eyes = sorted((r.x, r.y, r.w, r.h, r.parent_id) for r in found if r.kind == "eye")
    assert [(f.x, f.y, f.w, f.h) for f in faces] == [(10, 12, 30, 40)]
    assert eyes == [(5, 8, 6, 4, faces[0].box_id), (18, 8, 6, 4, faces[0].box_id)]


def test_detected_faces_agree_with_given_boxes(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = photos.detect_faces_and_eyes(spark, root).filter("kind = 'face'").collect()
    given = photos.boxes(spark, root).filter("kind = 'face'").collect()
    by_photo = {}
    for f in found:
        by_photo.setdefault(f.photo_id, []).append(f)
    inside = sum(
        any(f.x <= g.x + g.w / 2 < f.x + f.w and f.y <= g.y + g.h / 2 < f.y + f.h for f in by_photo.get(g.photo_id, []))
        for g in given
    )
    assert inside >= 0.7 * len(given)


def test_only_one_json_object_with_two_strings_of_digits_is_a_payload(spark):
    grid = "1" * 81
    good = f'{{"puzzle": "{grid}", "solution": "{grid}"}}'
    bad = [good + " tail", good + "," + good, good.replace('"', "'"), good.replace(f'"{grid}"', grid),
           good.replace(grid, grid + "\\n"), good.replace("1", "x"), good[:-1], "null", "", None]
    rows = [(i, p) for i, p in enumerate([good, *bad])]
    parsed = checks.parse_payloads(spark.createDataFrame(rows, "grid_id long, payload string"))
    assert [r.valid for r in parsed.orderBy("grid_id").collect()] == [True] + [False] * len(bad)


def test_photos_cut_short_are_listed_and_not_unpacked(spark):
    # Photos made up for the test: a whole one, one that lacks a byte, one without data.
    rows = [(i, ("", 2, 2, 3, 16, d)) for i, d in enumerate([bytes(range(12)), bytes(11), None])]
    schema = "photo_id long, image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
    photos = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in pixels.cut_short(photos).orderBy("photo_id").collect()] == [(1, 12, 11), (2, 12, 0)]
    got = pixels.decode_pixels(photos)
    assert sorted(tuple(r)[:6] for r in got.collect()) == [
        (0, y, x, 6 * y + 3 * x + 2, 6 * y + 3 * x + 1, 6 * y + 3 * x) for y in (0, 1) for x in (0, 1)
    ]
    assert "Exchange" not in got._jdf.queryExecution().toString()
