"""Builds a small folder of input tables for a test, with the same schemas as real inputs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "csv_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("path", pa.string()),
            ("origin", pa.string()),
            ("arrived_at", pa.timestamp("us", tz="UTC")),
            ("modified_at", pa.timestamp("us", tz="UTC")),
            ("batch_size", pa.string()),
        ]
    ),
    "csv_lines": pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("text", pa.string())]),
    "dotted_records": pa.schema(
        [
            ("record_id", pa.int64()),
            ("cells", pa.list_(pa.struct([("path", pa.string()), ("value", pa.string())]))),
        ]
    ),
    "user_store": pa.schema(
        [
            ("id", pa.int64()),
            ("name", pa.string()),
            ("age", pa.int32()),
            ("address", pa.string()),
            ("additional_info", pa.string()),
        ]
    ),
    "listing_requests": pa.schema(
        [("request_id", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC")), ("limit_text", pa.string())]
    ),
}

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def write_tables(folder: str, files=(), users=(), records=(), requests=()) -> str:
    """Write the five tables into ``folder``.

    ``files``: (file_id, batch_size, [line texts]) in arrival order; lines are
    numbered from 1. ``users``: (id, name, age, address, additional_info).
    ``records``: (record_id, [(path, value)]). ``requests``: (request_id, limit_text).
    """
    os.makedirs(folder, exist_ok=True)
    f_rows, l_rows = [], []
    for i, (fid, batch, lines) in enumerate(files):
        when = T0 + dt.timedelta(minutes=i)
        f_rows.append(dict(file_id=fid, path=f"landing/{fid}.csv", origin="upload", arrived_at=when,
                           modified_at=None, batch_size=batch))
        for n, text in enumerate(lines, start=1):
            l_rows.append(dict(file_id=fid, line_no=n, text=text))
    data = {
        "csv_files": f_rows,
        "csv_lines": l_rows,
        "user_store": [dict(id=u[0], name=u[1], age=u[2], address=u[3], additional_info=u[4]) for u in users],
        "dotted_records": [
            dict(record_id=r, cells=[dict(path=p, value=v) for p, v in cells]) for r, cells in records
        ],
        "listing_requests": [dict(request_id=r, requested_at=T0, limit_text=t) for r, t in requests],
    }
    for name, rows in data.items():
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMAS[name]), f"{folder}/{name}.parquet")
    return folder
