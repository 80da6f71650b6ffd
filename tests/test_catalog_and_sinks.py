"""The field catalog, file lineage, JSON export and database sink on rows made for the tests."""

import json
from collections import Counter

import pandas as pd
import pytest

from sheaf.operators.catalog import field_catalog
from sheaf.plans import jobs

USERS = "id bigint, name string, age int, address string, additional_info string"


def _walk(node, path=()):
    for key, value in node.items():
        if isinstance(value, dict):
            yield from _walk(value, (*path, key))
        else:
            yield (*path, key), value


def expected_catalog(users):
    people, texts = Counter(), {}
    for row in users:
        for source in ("address", "additional_info"):
            for path, value in _walk(json.loads(row[source] or "{}")):
                people[source, path] += 1
                texts.setdefault((source, path), Counter()).update([value] if isinstance(value, str) else [])
    out = set()
    for field, n in people.items():
        values = texts[field]
        empty = values.pop("", 0)
        top = min(values, key=lambda v: (-values[v], v.encode()), default=None)
        out.add((*field, n, empty, len(values), top, values.get(top, 0)))
    return out


def catalog_rows(df):
    return {(r[0], tuple(r[1]), *r[2:]) for r in df.collect()}


def test_catalog_of_odd_documents(spark):
    documents = [
        ('{"city": "b", "geo": {"x.y": "1", "z": {"": "é"}}}', None),
        ('{"city": "a", "geo": {}}', '{"tags": ["a"], "n": 5, "none": null, "city": ""}'),
        ('{"city": "", "geo": "text"}', "{}"),
        (None, '{"n": "5", "City": " a"}'),
    ]
    rows = [(i, "p", 1, *d) for i, d in enumerate(documents)]
    users = spark.createDataFrame(rows, USERS)
    assert catalog_rows(field_catalog(users)) == expected_catalog([r.asDict() for r in users.collect()])
    assert field_catalog(users.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_of_stored_people(spark, data_root, folder):
    users = pd.read_parquet(f"{data_root}/{folder}/user_store.parquet").to_dict("records")
    assert catalog_rows(jobs.field_catalog(spark, f"{data_root}/{folder}")) == expected_catalog(users)


def test_lineage_names_the_file_of_each_loaded_row(spark, odd):
    paths = pd.read_parquet(f"{odd}/csv_files.parquet").set_index("file_id")["path"]
    want = [(r.id, r.name, r.file_id, paths[r.file_id], r.record_no, r.line_no) for r in jobs.loaded_user_rows(spark, odd).collect()]
    assert sorted(map(tuple, jobs.file_lineage(spark, odd).collect())) == sorted(want)
