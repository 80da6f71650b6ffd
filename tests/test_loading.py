"""The file loading jobs against the sequential loader, on the small and the odd tables."""

import json

import pandas as pd
import pytest

import brute_loader as B
from sheaf.plans import jobs


def _tables(folder):
    files = pd.read_parquet(f"{folder}/csv_files.parquet").to_dict("records")
    lines = pd.read_parquet(f"{folder}/csv_lines.parquet")
    by_file = {}
    for fid, g in lines.groupby("file_id"):
        by_file[int(fid)] = list(zip(g["line_no"].astype(int), g["text"]))
    store = pd.read_parquet(f"{folder}/user_store.parquet").to_dict("records")
    for f in files:
        f["file_id"] = int(f["file_id"])
        f["batch_size"] = None if pd.isna(f["batch_size"]) else f["batch_size"]
    return files, by_file, store


def _json(v):
    return None if v is None else json.loads(v)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root, spark):
    folder = f"{data_root}/{request.param}"
    files, by_file, store = _tables(folder)
    expected = B.load_all(files, by_file, store)
    return folder, expected, store


def test_outcomes_match_sequential_loader(spark, case):
    folder, (outcomes, _, _), _ = case
    got = {r.file_id: r.asDict() for r in jobs.load_landed_files(spark, folder).collect()}
    assert set(got) == set(outcomes)
    for fid, want in outcomes.items():
        row = got[fid]
        assert (row["records"], row["stored"], row["first_bad"], row["error"]) == (
            want["records"], want["stored"], want["first_bad"], want["error"]
        ), fid


def test_loaded_rows_match_sequential_loader(spark, case):
    folder, (_, rows, _), _ = case
    got = jobs.loaded_user_rows(spark, folder).collect()
    assert len(got) == len(rows)
    want = {(r["file_id"], r["record_no"]): r for r in rows}
    for g in got:
        w = want[(g.file_id, g.record_no)]
        assert (g.line_no, g.id, g.name, g.age) == (w["line_no"], w["id"], w["name"], w["age"])
        assert _json(g.address) == _json(w["address"])
        assert _json(g.additional_info) == _json(w["additional_info"])


def test_ids_are_unique_and_above_stored(spark, case):
    folder, _, store = case
    got = jobs.loaded_user_rows(spark, folder).select("id").collect()
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    top = max((u["id"] for u in store), default=0)
    assert all(i > top for i in ids)


def test_report_after_loading(spark, case):
    folder, (_, rows, _), store = case
    counts = [0, 0, 0, 0]
    for a in [u["age"] for u in store] + [r["age"] for r in rows]:
        counts[B.band_index(a)] += 1
    total = sum(counts)
    want = [(b, B.pct(n, total)) for b, n in zip(B.BANDS, counts)]
    got = [(r.age_group, r.pct) for r in jobs.ingest_report(spark, folder).collect()]
    assert got == want


def test_upload_replies(spark, case):
    folder, (outcomes, _, after), _ = case
    got = {(r.file_id, r.age_group): (r.inserted, r.pct) for r in jobs.upload_replies(spark, folder).collect()}
    want = {}
    for fid, o in outcomes.items():
        if o["error"] is None:
            counts = after[fid]
            for b, n in zip(B.BANDS, counts):
                want[(fid, b)] = (o["stored"], B.pct(n, sum(counts)))
    assert got == want


def test_validate_records(spark, case):
    folder = case[0]
    files, by_file, _ = _tables(folder)
    want = {}
    for f in files:
        header, scanned = B.scan_file(by_file.get(f["file_id"], []))
        if header is None or not B.header_check(header)[0]:
            continue
        for record_no, line_no, fields, reason in scanned:
            err = "malformed" if fields is None else B.map_nested(B.nest(zip(header, fields)))[4]
            want[(f["file_id"], record_no)] = (line_no, err)
    got = {(r.file_id, r.record_no): (r.line_no, r.error) for r in jobs.validate_records(spark, folder).collect()}
    assert got == want


def test_check_headers_and_shapes(spark, case):
    folder = case[0]
    files, by_file, _ = _tables(folder)
    want_headers, want_shapes = {}, {}
    for f in files:
        header, scanned = B.scan_file(by_file.get(f["file_id"], []))
        if header is None:
            continue
        want_headers[f["file_id"]] = B.header_check(header)
        bad = [s for s in scanned if s[2] is None]
        if bad:
            want_shapes[f["file_id"]] = (bad[0][0], bad[0][1], bad[0][3])
    got_h = {r.file_id: (r.ok, r.position, r.expected, r.found) for r in jobs.check_headers(spark, folder).collect()}
    assert got_h == want_headers
    got_s = {r.file_id: (r.record_no, r.line_no, r.reason) for r in jobs.check_record_shape(spark, folder).collect()}
    assert got_s == want_shapes


def test_ingest_one_file(spark, case):
    folder, (outcomes, _, _), _ = case
    fid = 1 if 1 in outcomes else sorted(outcomes)[0]
    row = jobs.ingest_csv(spark, folder, fid).first()
    o = outcomes[fid]
    assert (row.stored, row.first_bad, row.error) == (o["stored"], o["first_bad"], o["error"])
    assert row.inserted == (o["stored"] if o["error"] is None else None)
    missing = jobs.ingest_csv(spark, folder, -12345).first()
    assert (missing.error, missing.stored, missing.inserted) == ("file_not_found", 0, None)


def test_load_error_profile(spark, case):
    folder, (outcomes, _, _), _ = case
    want = {}
    for o in outcomes.values():
        lost = o["first_bad"] - 1 - o["stored"] if o["first_bad"] is not None else 0
        w = want.setdefault(o["error"], [0, 0, 0, 0])
        for i, v in enumerate((1, o["records"], o["stored"], lost)):
            w[i] += v
    got = {r.error: [r.loads, r.records_read, r.rows_stored, r.rows_not_committed]
           for r in jobs.load_error_profile(spark, folder).collect()}
    assert got == want
