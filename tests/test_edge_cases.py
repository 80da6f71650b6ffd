"""Edge cases of the loader, the report and listings on small hand-made tables.

All names, addresses and values below are made up for the test.
"""

import json

import pytest

from sheaf.plans import jobs
from sheaf.sources.users_table import USERS_SCHEMA, UsersTable
from tables_kit import write_tables

HEADER = "name.firstName,name.lastName,age,address.line1,address.line2,address.city,address.state,gender"
FIRST_FILE = [
    HEADER,
    "Mira,Okon,62,12 Quay Rd,,Harwick,NS,female",
    "Tomas,Velde,9,80 Mill Ln,Flat 4,Ostby,QC,male",
    "Ines,Rahm,41,7 Dyke St,,Lowen,ON,female",
]
SECOND_FILE = [HEADER, "Olu,Sand,33,5 Kiln Way,,Perrin,BC,male"]


def _report(rows):
    return [(r.age_group, r.pct) for r in rows]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


def test_two_loads_into_an_empty_table(spark, folder):
    write_tables(folder, files=[(1, None, FIRST_FILE), (2, None, SECOND_FILE)])
    assert _report(jobs.ingest_report(spark, folder).collect()) == [
        ("< 20", 25.0), ("20 to 40", 25.0), ("40 to 60", 25.0), ("> 60", 25.0)
    ]
    rows = sorted(jobs.loaded_user_rows(spark, folder).collect(), key=lambda r: r.id)
    assert [(r.id, r.age) for r in rows] == [(1, 62), (2, 9), (3, 41), (4, 33)]
    assert rows[0].name == "Mira Okon"
    assert json.loads(rows[0].address) == {"line1": "12 Quay Rd", "line2": "", "city": "Harwick", "state": "NS"}
    assert json.loads(rows[0].additional_info) == {"gender": "female"}
    replies = {(r.file_id, r.age_group): (r.inserted, r.pct) for r in jobs.upload_replies(spark, folder).collect()}
    assert replies[(1, "40 to 60")] == (3, 33.33)
    assert replies[(2, "20 to 40")] == (1, 25.0)


def test_writing_a_load_again_without_rows_empties_it(spark, tmp_path):
    table = UsersTable(spark, str(tmp_path / "users")).create()
    rows = spark.createDataFrame([(1, "Mira Okon", 62, None, None)], USERS_SCHEMA)
    table.append(rows, "one")
    table.append(rows, "two")
    table.append(rows.limit(0), "one")
    assert table.load_rows("one").count() == 0 and table.scan().count() == 1


def test_empty_table_report_has_four_zero_bands(spark, folder):
    write_tables(folder)
    assert _report(jobs.age_distribution(spark, folder).collect()) == [
        ("< 20", 0.0), ("20 to 40", 0.0), ("40 to 60", 0.0), ("> 60", 0.0)
    ]
    assert [r.total for r in jobs.total_count(spark, folder).collect()] == [0]
    assert jobs.group_count(spark, folder).count() == 0
    assert [(r.age_group, r.n) for r in jobs.zero_fill_join(spark, folder).collect()] == [
        ("< 20", 0), ("20 to 40", 0), ("40 to 60", 0), ("> 60", 0)
    ]


def test_band_edges_and_exact_rounding(spark, folder, tmp_path):
    ages = [-5, 19, 20, 40, 41, 60, 61, 200]
    write_tables(folder, users=[(i + 1, f"P{i}", a, None, None) for i, a in enumerate(ages)])
    assert [p for _, p in _report(jobs.age_distribution(spark, folder).collect())] == [25.0] * 4
    one_in_32 = write_tables(str(tmp_path / "t32"), users=[(i + 1, "P", 10 if i == 0 else 30, None, None) for i in range(32)])
    assert _report(jobs.age_distribution(spark, one_in_32).collect())[0] == ("< 20", 3.13)
    rows = [(i + 1, "P", 10 if i < 23 else 30, None, None) for i in range(160)]
    in_160 = write_tables(str(tmp_path / "t160"), users=rows)
    assert _report(jobs.age_distribution(spark, in_160).collect())[0] == ("< 20", 14.38)


def test_listing_limits(spark, folder):
    texts = [None, "abc", "0", "-3", "7.9", "501", " 25", "20abc", "1e2", "9999999999999", "5,6"]
    write_tables(folder, requests=list(enumerate(texts, start=1)))
    got = {r.request_id: r.limit for r in jobs.listing_limit(spark, folder).collect()}
    assert [got[i] for i in range(1, len(texts) + 1)] == [100, 100, 100, 1, 7, 500, 25, 20, 1, 500, 5]


def test_latest_rows_newest_first(spark, folder):
    write_tables(folder, users=[(i * 3, f"P{i}", 30, None, None) for i in range(1, 8)])
    rows = jobs.latest_rows(spark, folder, "3").collect()
    assert [(r.rank, r.id) for r in rows] == [(1, 21), (2, 18), (3, 15)]


def _outcome(spark, folder, fid):
    return {r.file_id: r for r in jobs.load_landed_files(spark, folder).collect()}[fid]


def test_csv_dialect(spark, folder):
    lines = [
        "﻿ name.firstName , name.lastName ,age,note",
        "",
        'Ann,Lee,30,"x,1"',
        'Bob,Ray,31,"say ""hi"""',
        'Cid,Fox,32," y "',
        "Dee,Gil,33,\"two",
        'lines"',
        "   ",
    ]
    write_tables(folder, files=[(5, None, lines)])
    scanned = {r.record_no: r for r in jobs.csv_scan(spark, folder).collect()}
    assert [scanned[i].fields[3] for i in (1, 2, 3, 4)] == ["x,1", 'say "hi"', " y ", "two\nlines"]
    assert scanned[4].line_no == 6
    # A line of spaces is a record with one empty field: too few fields.
    assert scanned[5].malformed and scanned[5].fields is None
    o = _outcome(spark, folder, 5)
    assert (o.records, o.first_bad, o.error, o.stored) == (5, 5, "malformed", 0)


@pytest.mark.parametrize(
    "bad_line",
    ["Ann,Lee", "Ann,Lee,30,x,extra", 'Ann,Lee,3"0,x', 'Ann,Lee,"30"x,x', 'Ann,Lee,30,"never closed'],
)
def test_malformed_records(spark, folder, bad_line):
    write_tables(folder, files=[(9, None, ["name.firstName,name.lastName,age,x", "Ok,Fine,20,a", bad_line, "Not,Read,20,b"])])
    shape = jobs.check_record_shape(spark, folder).collect()
    assert [(r.record_no, r.line_no) for r in shape] == [(2, 3)]
    assert {r.record_no for r in jobs.csv_scan(spark, folder).collect()} == {1, 2}


@pytest.mark.parametrize(
    "header,position,found",
    [
        ("name.lastName,name.firstName,age", 1, "name.lastName"),
        ("name.firstName,name.lastName,Age", 3, "Age"),
        ("name.firstName,name.lastName", 3, ""),
    ],
)
def test_header_errors(spark, folder, header, position, found):
    write_tables(folder, files=[(3, None, [header, "a,b,c"])])
    row = jobs.check_headers(spark, folder).first()
    assert (row.ok, row.position, row.found) == (False, position, found)
    o = _outcome(spark, folder, 3)
    assert (o.records, o.stored, o.first_bad, o.error) == (0, 0, None, "header")


def test_empty_and_header_only_files(spark, folder):
    write_tables(folder, files=[(1, None, []), (2, None, [HEADER]), (3, None, ["", ""])])
    got = {r.file_id: (r.records, r.stored, r.first_bad, r.error) for r in jobs.load_landed_files(spark, folder).collect()}
    assert got == {1: (0, 0, None, None), 2: (0, 0, None, None), 3: (0, 0, None, None)}
    assert {r.file_id for r in jobs.check_headers(spark, folder).collect()} == {2}


@pytest.mark.parametrize(
    "cells,expected",
    [
        ([("a.b.c", "1")], {"a": {"b": {"c": "1"}}}),
        ([("a..b", "1")], {"a": {"b": "1"}}),
        ([(".", "1")], {}),
        ([("a", "1"), ("a.b", "2")], {"a": {"b": "2"}}),
        ([("a.b", "1"), ("a", "2")], {"a": "2"}),
        ([("a.b", "1"), ("a", "2"), ("a.c", "3")], {"a": {"c": "3"}}),
        ([("a", "1"), ("a", "2")], {"a": "2"}),
        ([("A", "1"), ("a", "2")], {"A": "1", "a": "2"}),
        ([("t.0", "x"), ("t.1", "y")], {"t": {"0": "x", "1": "y"}}),
        ([("k", 'q"uote\\back\ttab\nline')], {"k": 'q"uote\\back\ttab\nline'}),
        ([("k", None), ("j", "")], {"j": ""}),
    ],
)
def test_nesting(spark, folder, cells, expected):
    write_tables(folder, records=[(1, cells)])
    assert json.loads(jobs.nest_dotted(spark, folder).first().nested) == expected


def test_names_and_ages(spark, folder):
    def rec(i, first, last, age, extra=()):
        return (i, [("name.firstName", first), ("name.lastName", last), ("age", age), *extra])

    records = [
        rec(1, " Ada　", "", "35.9"),
        rec(2, " ", "\t", "30"),
        rec(3, "Al", "Bo", "42abc", [("name.middleName", "Q")]),
        rec(4, "Al", "Bo", "1e3"),
        rec(5, "Al", "Bo", "0x1F"),
        rec(6, "Al", "Bo", "-5"),
        rec(7, "Al", "Bo", "+7"),
        rec(8, "Al", "Bo", "007"),
        rec(9, "Al", "Bo", ""),
        rec(10, "Al", "Bo", "abc"),
        rec(11, "Al", "Bo", ".5"),
        rec(12, "Al", "Bo", "- 5"),
        rec(13, "Al", "Bo", "2147483647"),
        rec(14, "Al", "Bo", "2147483648"),
        rec(15, "Al  Bo", None, "  12"),
    ]
    write_tables(folder, records=records)
    got = {r.record_id: r for r in jobs.map_users(spark, folder).collect()}
    assert got[1].name == "Ada" and got[1].age == 35
    assert got[2].error == "empty_name"
    assert got[3].additional_info is None
    assert [got[i].age for i in range(3, 9)] == [42, 1, 0, -5, 7, 7]
    assert [got[i].error for i in range(9, 13)] == ["invalid_age"] * 4
    assert got[13].age == 2147483647 and got[14].error == "age_out_of_range"
    assert got[15].name == "Al  Bo" and got[15].age == 12


def test_bare_address_and_json_rules(spark, folder):
    header = "name.firstName,name.lastName,age,address"
    lines = [header, "A,B,30,", 'A,B,31,"{""city"":""X""}"', 'A,B,32,"{""a"":1,""a"":2}"', "A,B,33,12 Main St"]
    write_tables(folder, files=[(4, "2", lines)])
    v = {r.record_no: r.error for r in jobs.validate_records(spark, folder).collect()}
    assert v == {1: None, 2: None, 3: None, 4: "invalid_json"}
    rows = {r.record_no: r for r in jobs.loaded_user_rows(spark, folder).collect()}
    assert rows[1].address is None and json.loads(rows[2].address) == {"city": "X"}
    o = _outcome(spark, folder, 4)
    assert (o.records, o.stored, o.first_bad, o.error) == (4, 2, 4, "invalid_json")


@pytest.mark.parametrize("bad,stored", [(4, 2), (5, 4)])
def test_committed_batches_of_a_failed_load(spark, folder, bad, stored):
    rows = [f"P{i},Q,{'n/a' if i == bad else 30}" for i in range(1, 7)]
    write_tables(folder, files=[(8, "2", ["name.firstName,name.lastName,age", *rows])])
    o = _outcome(spark, folder, 8)
    assert (o.records, o.stored, o.first_bad, o.error) == (bad, stored, bad, "invalid_age")
    assert jobs.loaded_user_rows(spark, folder).count() == stored
    assert not [r for r in jobs.upload_replies(spark, folder).collect() if r.file_id == 8]


def test_same_rows_loaded_twice_are_stored_twice(spark, folder):
    write_tables(folder, files=[(1, None, FIRST_FILE), (2, None, FIRST_FILE)])
    rows = jobs.loaded_user_rows(spark, folder).collect()
    assert sorted(r.id for r in rows) == list(range(1, 7))


@pytest.mark.parametrize("text,expected", [(None, 1000), ("0", 1000), ("abc", 1000), ("-5", 1), ("1e3", 1), ("5000", 5000), ("99999999999999999999", 1000)])
def test_effective_batch_size(spark, folder, text, expected):
    write_tables(folder, files=[(1, text, [])])
    assert jobs.effective_batch_size(spark, folder).first().batch_size == expected


@pytest.mark.parametrize(
    "cells,text",
    [
        ([("zip", "1"), ("city", "X"), ("line1", "a")], '{"zip": "1", "city": "X", "line1": "a"}'),
        ([("b.x", "1"), ("aa", "2"), ("c", "3")], '{"b": {"x": "1"}, "c": "3", "aa": "2"}'),
        ([("é", "1"), ("f", "2"), ("ab", "3")], '{"f": "2", "ab": "3", "é": "1"}'),
        ([("a.b.c", "1"), ("a.b.d", "2"), ("a.e", "3")], '{"a": {"b": {"c": "1", "d": "2"}, "e": "3"}}'),
        ([("a.bb.c", "1"), ("a.e", "3")], '{"a": {"e": "3", "bb": {"c": "1"}}}'),
    ],
)
def test_json_is_written_in_stored_document_form(spark, folder, cells, text):
    write_tables(folder, records=[(1, cells)])
    assert jobs.nest_dotted(spark, folder).first().nested == text


def test_csv_rows_use_the_stored_document_form(spark, folder):
    header = "name.firstName,name.lastName,age,address.state,address.city,meta.x.y,zz"
    write_tables(folder, files=[(1, None, [header, "A,B,30,IL,Ely,v,w"])])
    row = jobs.loaded_user_rows(spark, folder).first()
    assert row.address == '{"city": "Ely", "state": "IL"}'
    assert row.additional_info == '{"zz": "w", "meta": {"x": {"y": "v"}}}'
