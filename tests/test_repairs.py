"""Undoing repeated loads, salvaging failed ones and checking a stored table, against plain versions."""

import json
from collections import Counter

import duckdb

from brute_loader import load_all, map_nested, nest, trim
from plain_csv import parse_file
from sheaf.operators.constraints import CONSTRAINT_FAULTS_SQL, constraint_faults
from sheaf.plans import jobs, repeats, salvage
from sheaf.session import work_path
from sheaf.sources.tables import read_table
from tables_kit import write_tables

HEADER = "name.firstName,name.lastName,age,note"
PEOPLE = [f"P{i},x,{i},n" for i in range(9)]
BAD = "A,B,none,n"
# Made-up files: (file_id, batch size, lines).
FILES = [
    (5, "3", [HEADER, *PEOPLE, BAD]),
    (3, "2", [HEADER, *PEOPLE, BAD]),  # equal to the one before; stores fewer
    (9, "4", [HEADER, *PEOPLE[:7], BAD]),
    (4, "1", [HEADER, *PEOPLE, BAD]),
    (2, "1000", ["", HEADER, PEOPLE[0], PEOPLE[0]]),
    (1, "1000", ["", HEADER, PEOPLE[0], PEOPLE[0]]),
    (6, None, []),
    (7, "2", [HEADER, "a,b,1,n", 'a,b"x,2,n', 'a,b,3,"two', 'lines"', '"q', 'r",b,4,"x', 'y",z', "a,b,5", "", "a,b,6,n", '"open,b,7,n', "a,b,8,n"]),
    (8, "1", ["age,name", "1,A"]),
]


def plain(files):
    listed = [dict(file_id=i, arrived_at=n, batch_size=size) for n, (i, size, _) in enumerate(files)]
    return load_all(listed, {i: list(enumerate(lines, start=1)) for i, _, lines in files}, [])


def test_rows_of_repeated_loads_are_removed(spark, tmp_path):
    folder = write_tables(str(tmp_path), FILES)
    outcomes, rows, _ = plain(FILES)
    seen, want = {}, set()
    for file_id, _, lines in FILES:
        for record in range(1, outcomes[file_id]["stored"] + 1):
            first = seen.setdefault((tuple(lines), record), file_id)
            if first != file_id:
                want.add((file_id, record, first))
    result = jobs.load_files(spark, folder)
    files, lines = (read_table(spark, folder, name) for name in ("csv_files", "csv_lines"))
    got = repeats.undo_repeats(result.table, result.load_id, files, lines, result.outcomes)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    left = Counter((r.source_file_id, r.source_record_no) for r in result.table.loaded_rows().collect())
    assert left == Counter((r["file_id"], r["record_no"]) for r in rows if (r["file_id"], r["record_no"]) not in {w[:2] for w in want})
    small, large = (dict(map(tuple, repeats.content_digests(files, lines, size).collect())) for size in (2, 1000))
    assert small == large and len(set(small.values())) == 6


def test_records_known_from_earlier_loads_are_one_number_per_file(spark):
    outcomes = spark.createDataFrame([(1, 1, 3), (2, 2, 5), (3, 3, 4), (4, 4, 2), (5, 5, 0)], "file_id long, arrived_at long, stored long")
    contents = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "a")], "file_id long, content string")
    loads = repeats.known_records(outcomes, contents)
    assert {r.file_id: r.known for r in loads.collect()} == {1: 0, 2: 3, 3: 5, 4: 0}


def tried_in_turn(lines, stored):
    """Every record after the first ``stored`` ones, reading afresh after each malformed one."""
    numbered = list(enumerate(lines, start=1))
    records = parse_file(numbered)
    header, at = [trim(h) for h in records[0][1]], records[stored + 1][0] - 1
    while at < len(lines):
        if not lines[at]:
            at += 1
            continue
        (line_no, fields), *others = parse_file(numbered[at:])
        if fields is None or len(fields) != len(header):
            yield line_no, "malformed", None
            at += 1
            continue
        name, age, _, info, error = map_nested(nest(zip(header, fields)))
        yield line_no, error, None if error else (name, age, json.loads(info))
        at = others[0][0] - 1 if others else len(lines)


def test_records_of_failed_loads_are_salvaged(spark, tmp_path):
    folder = write_tables(str(tmp_path), FILES)
    outcomes, rows, _ = plain(FILES)
    want = [(i, *tried) for i, _, lines in FILES if outcomes[i]["first_bad"] for tried in tried_in_turn(lines, outcomes[i]["stored"])]
    files, lines = (read_table(spark, folder, name) for name in ("csv_files", "csv_lines"))
    for chunk_lines in (2, 1000):
        result = jobs.load_files(spark, folder)
        quarantine = work_path(spark, "quarantine")
        tried = salvage.salvage_records(result.table, files, lines, result.outcomes, quarantine, chunk_lines)
        got = [(r.file_id, r.line_no, r.error, None if r.error else (r.name, r.age, json.loads(r.additional_info))) for r in tried.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
        bad = spark.read.parquet(quarantine).count()
        assert bad == sum(1 for w in want if w[2]) and result.table.scan().count() == len(rows) + len(want) - bad
        assert result.table.scan().distinct().count() == result.table.scan().count()  # new ids


def test_faults_of_a_stored_table(spark):
    rows = [(1, "A", 1, None, None), (1, "A", 1, '{"a"', "{}"), (2, None, None, "{} x", '{"a": 1, "a": 2}'), (3, "", -1, "[]", None), (3, None, 1, None, "")]
    rows += [(i, "A", 1, None, None) for i in range(10, 200)] + [(150, "B", 2, None, None)]
    schema = "id long, name string, age int, address string, additional_info string"
    for far in (0, 1 << 40):  # dense ids, then sparse ones
        users = [*rows, (far + 500, "A", 1, None, None)]
        stored_users = spark.createDataFrame(users, schema).toPandas()  # read by the reference SQL
        want = duckdb.connect().register("stored_users", stored_users).sql(CONSTRAINT_FAULTS_SQL).fetchall()
        assert Counter(map(tuple, constraint_faults(spark.createDataFrame(users, schema)).collect())) == Counter(want)
    assert constraint_faults(spark.createDataFrame([], schema)).collect() == []
