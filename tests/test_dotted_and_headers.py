"""Dotted-record mapping, table writes and header profiles against plain-Python models."""

import json
from collections import Counter

import pandas as pd
import pytest

import brute_loader as B
from sheaf.operators import mapping
from sheaf.plans import jobs
from test_loading import _tables


def _j(v):
    return None if v is None else json.loads(v)


def _canon(v):
    return json.dumps(_j(v), sort_keys=True)


def _doc(v):
    """JSON text in the stored document form: keys by byte length, then bytes; ', ' and ': '."""
    if v is None:
        return None

    def order(o):
        if isinstance(o, dict):
            keys = sorted(o, key=lambda k: (len(k.encode()), k.encode()))
            return {k: order(o[k]) for k in keys}
        return o

    return json.dumps(order(json.loads(v)), ensure_ascii=False)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def dotted(folder):
    recs = pd.read_parquet(f"{folder}/dotted_records.parquet").to_dict("records")
    out = {}
    for r in recs:
        cells = [(c["path"], c["value"]) for c in r["cells"]]
        nested = B.nest(cells)
        first = [v for p, v in cells if p == "name.firstName"]
        last = [v for p, v in cells if p == "name.lastName"]
        age = [v for p, v in cells if p == "age"]
        name = B.full_name(first[-1] if first else None, last[-1] if last else None)
        age_text = age[-1] if age else None
        value, status = B.int_status(age_text)
        mapped = B.map_nested(nested, check_bare_address=False)
        out[int(r["record_id"])] = dict(
            nested=nested, name=name, age_text=age_text, value=value, status=status, mapped=mapped,
            first=first[-1] if first else None, last=last[-1] if last else None,
        )
    return out


def test_nest_dotted(spark, folder, dotted):
    got = {r.record_id: json.loads(r.nested) for r in jobs.nest_dotted(spark, folder).collect()}
    assert got == {k: v["nested"] for k, v in dotted.items()}


def test_subtree_and_residual(spark, folder, dotted):
    addr = {r.record_id: _j(r.address) for r in jobs.extract_subtree(spark, folder).collect()}
    rest = {r.record_id: _j(r.additional_info) for r in jobs.pack_residual(spark, folder).collect()}
    for k, v in dotted.items():
        a = v["nested"].get("address")
        assert addr[k] == (a if isinstance(a, dict) else None)
        others = {x: y for x, y in v["nested"].items() if x not in ("name", "age", "address")}
        assert rest[k] == (others or None)


def test_map_users(spark, folder, dotted):
    got = {r.record_id: r for r in jobs.map_users(spark, folder).collect()}
    assert set(got) == set(dotted)
    for k, v in dotted.items():
        g, m = got[k], v["mapped"]
        assert g.name == v["name"]
        want_err = m[4]
        assert g.error == want_err
        if want_err is None:
            assert g.age == v["value"]
            assert _j(g.address) == _j(m[2]) and _j(g.additional_info) == _j(m[3])
        else:
            assert g.age is None and g.address is None and g.additional_info is None


def _valid(dotted):
    return {k: v for k, v in dotted.items() if v["mapped"][4] is None}


def test_table_append_doubles(spark, folder, dotted):
    # Stored and new rows share one JSON text form, so equal people group together.
    store = pd.read_parquet(f"{folder}/user_store.parquet").to_dict("records")
    want = Counter()
    for u in store:
        want[(u["name"], int(u["age"]), u["address"], u["additional_info"])] += 1
    for v in _valid(dotted).values():
        m = v["mapped"]
        want[(m[0], m[1], _doc(m[2]), _doc(m[3]))] += 2
    got = Counter()
    for r in jobs.table_append(spark, folder).collect():
        got[(r.name, r.age, r.address, r.additional_info)] += r.copies
    assert got == want
    assert all(n == 1 for n in Counter((r.name, r.age, r.address, r.additional_info)
                                       for r in jobs.table_append(spark, folder).collect()).values())


def test_load_dotted_records(spark, folder, dotted):
    store = pd.read_parquet(f"{folder}/user_store.parquet")
    top = int(store["id"].max()) if len(store) else 0
    got = jobs.load_dotted_records(spark, folder).collect()
    valid = _valid(dotted)
    assert len(got) == len(store) + len(valid)
    new = sorted((r for r in got if r.record_id is not None), key=lambda r: r.record_id)
    assert [r.record_id for r in new] == sorted(valid)
    assert [r.id for r in new] == list(range(top + 1, top + 1 + len(new)))
    for r in new:
        m = valid[r.record_id]["mapped"]
        assert (r.name, r.age, _j(r.address), _j(r.additional_info)) == (m[0], m[1], _j(m[2]), _j(m[3]))


def test_jdbc_round_trip(spark, folder, dotted):
    got = {r.record_id: r for r in jobs.jdbc_append(spark, folder).collect()}
    valid = _valid(dotted)
    assert set(got) == set(valid)
    for k, v in valid.items():
        m = v["mapped"]
        g = got[k]
        assert (g.name, g.age, _j(g.address), _j(g.additional_info)) == (m[0], m[1], _j(m[2]), _j(m[3]))


def test_header_tree_and_distinct_headers(spark, folder):
    files, by_file, _ = _tables(folder)
    want_tree, want_distinct = {}, Counter()
    line_counts = Counter()
    lines = pd.read_parquet(f"{folder}/csv_lines.parquet")
    for fid, n in lines.groupby("file_id").size().items():
        line_counts[int(fid)] = int(n)
    files_per = Counter()
    for f in files:
        header, _ = B.scan_file(by_file.get(f["file_id"], []))
        if header is None:
            continue
        files_per[tuple(header)] += 1
        want_distinct[tuple(header)] += line_counts[f["file_id"]]
        paths = [[s for s in h.split(".") if s] for h in header]
        for i, p in enumerate(paths):
            later = paths[i + 1:]
            clash = any(q and (q[: len(p)] == p or p[: len(q)] == q) for q in later)
            want_tree[(f["file_id"], i + 1)] = (header[i], p, bool(p) and not clash)
    got_tree = {(r.file_id, r.position): (r.name, list(r.path), r.kept) for r in jobs.header_tree(spark, folder).collect()}
    assert got_tree == want_tree
    got = {tuple(r.header): (r.files, r.lines) for r in jobs.distinct_headers(spark, folder).collect()}
    assert got == {h: (files_per[h], want_distinct[h]) for h in files_per}


def test_csv_scan(spark, folder):
    files, by_file, _ = _tables(folder)
    want = {}
    for f in files:
        header, scanned = B.scan_file(by_file.get(f["file_id"], []))
        for record_no, line_no, fields, reason in scanned:
            want[(f["file_id"], record_no)] = (line_no, fields is None, fields)
    got = {
        (r.file_id, r.record_no): (r.line_no, r.malformed, list(r.fields) if r.fields is not None else None)
        for r in jobs.csv_scan(spark, folder).collect()
    }
    assert got == want


def test_each_part_of_a_record_is_worked_out_once(spark):
    cells = [("name.firstName", "Ann"), ("name.lastName", "Lee"), ("age", "41")]
    records = spark.createDataFrame([(1, cells)], "record_id long, cells array<struct<path string, value string>>")
    mapped = mapping.map_dotted_records(records)
    assert mapped.select("name", "age", "error").collect() == [("Ann Lee", 41, None)]
    plan = mapped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
