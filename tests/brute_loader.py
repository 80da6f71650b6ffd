"""A sequential, pure-Python loader used as the expected side of the tests.

It loads the files one at a time, record by record, with plain dictionaries, the
way a single-process loader would, and shares no code with the Spark jobs.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

from plain_csv import parse_file

# Tab, line breaks, every Unicode space separator, U+2028, U+2029 and U+FEFF.
WS = " \\t\\n\\x0b\\x0c\\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
_TRIM = re.compile(f"^[{WS}]+|[{WS}]+$")
_LEAD = re.compile(f"^[{WS}]*([+-]?[0-9]+)")
BANDS = ["< 20", "20 to 40", "40 to 60", "> 60"]
REQUIRED = ["name.firstName", "name.lastName", "age"]


def trim(s: str) -> str:
    return _TRIM.sub("", s)


def leading_int(s):
    m = _LEAD.match(s) if isinstance(s, str) else None
    return int(m.group(1)) if m else None


def int_status(s):
    v = leading_int(s)
    if v is None:
        return None, "none"
    if not -(2**31) <= v <= 2**31 - 1:
        return None, "out_of_range"
    return v, "ok"


def nest(pairs):
    """Set each (dotted path, value) in order on one dict."""
    obj: dict = {}
    for path, value in pairs:
        if value is None:
            continue
        segs = [s for s in path.split(".") if s]
        if not segs:
            continue
        cur = obj
        for s in segs[:-1]:
            if not isinstance(cur.get(s), dict):
                cur[s] = {}
            cur = cur[s]
        cur[segs[-1]] = value
    return obj


def is_json_document(text: str) -> bool:
    def no_constants(_):
        raise ValueError

    try:
        json.loads(text, parse_constant=no_constants)
    except ValueError:
        return False
    return True


def full_name(first, last) -> str:
    f = first if isinstance(first, str) else ""
    l_ = last if isinstance(last, str) else ""
    return trim(trim(f) + " " + trim(l_))


def map_nested(nested: dict, check_bare_address: bool = True):
    """(name, age, address, additional_info, error) for one nested record."""
    name_obj = nested.get("name")
    name_obj = name_obj if isinstance(name_obj, dict) else {}
    name = full_name(name_obj.get("firstName"), name_obj.get("lastName"))
    age_text = nested.get("age") if isinstance(nested.get("age"), str) else None
    age, status = int_status(age_text)
    addr = nested.get("address")
    address = None
    bad_json = False
    if isinstance(addr, dict):
        address = json.dumps(addr)
    elif isinstance(addr, str) and addr != "":
        address = addr
        bad_json = check_bare_address and not is_json_document(addr)
    rest = {k: v for k, v in nested.items() if k not in ("name", "age", "address")}
    info = json.dumps(rest) if rest else None
    error = None
    if name == "":
        error = "empty_name"
    elif status == "none":
        error = "invalid_age"
    elif status == "out_of_range":
        error = "age_out_of_range"
    elif bad_json:
        error = "invalid_json"
    if error:
        return name, None, None, None, error
    return name, age, address, info, None


def batch_size(text) -> int:
    v = leading_int(text) if text is not None else None
    if v is None or v == 0 or not -(2**63) <= v <= 2**63 - 1:
        return 1000
    return 1 if v < 0 else v


def header_check(header):
    for i, name in enumerate(REQUIRED):
        found = header[i] if i < len(header) else ""
        if found != name:
            return False, i + 1, name, found
    return True, None, None, None


def scan_file(lines):
    """(header or None, [(record_no, line_no, fields or None, reason)]) up to the first malformed record."""
    recs = parse_file(lines)
    if not recs:
        return None, []
    header_line, header_fields = recs[0]
    header = [trim(h) for h in header_fields] if header_fields is not None else []
    out = []
    for i, (line_no, fields) in enumerate(recs[1:], start=1):
        if fields is None:
            out.append((i, line_no, None, "quote"))
            break
        if len(fields) != len(header):
            out.append((i, line_no, None, "field_count"))
            break
        out.append((i, line_no, fields, None))
    return header, out


def load_all(files, lines_by_file, user_store):
    """Load files (dicts with file_id, arrived_at, batch_size) in arrival order.

    Returns (outcomes by file_id, stored rows, band counts after each load).
    """
    next_id = max((u["id"] for u in user_store), default=0) + 1
    counts = [0, 0, 0, 0]
    for u in user_store:
        counts[band_index(u["age"])] += 1
    outcomes, rows, after = {}, [], {}
    for f in sorted(files, key=lambda f: (f["arrived_at"], f["file_id"])):
        fid = f["file_id"]
        header, scanned = scan_file(lines_by_file.get(fid, []))
        if header is None:
            outcomes[fid] = dict(records=0, stored=0, first_bad=None, error=None)
        elif not header_check(header)[0]:
            outcomes[fid] = dict(records=0, stored=0, first_bad=None, error="header")
        else:
            mapped = []
            first_bad = None
            for record_no, line_no, fields, reason in scanned:
                if fields is None:
                    m = (None, None, None, None, "malformed")
                else:
                    m = map_nested(nest(zip(header, fields)))
                mapped.append((record_no, line_no, m))
                if m[4] is not None:
                    first_bad = (record_no, m[4])
                    break
            b = batch_size(f["batch_size"])
            if first_bad is None:
                n = len(mapped)
                outcomes[fid] = dict(records=n, stored=n, first_bad=None, error=None)
            else:
                k = first_bad[0]
                n = (k - 1) // b * b
                outcomes[fid] = dict(records=k, stored=n, first_bad=k, error=first_bad[1])
            for record_no, line_no, m in mapped[:n]:
                rows.append(
                    dict(
                        file_id=fid, record_no=record_no, line_no=line_no, id=next_id,
                        name=m[0], age=m[1], address=m[2], additional_info=m[3],
                    )
                )
                counts[band_index(m[1])] += 1
                next_id += 1
        after[fid] = list(counts)
    return outcomes, rows, after


def band_index(age: int) -> int:
    if age < 20:
        return 0
    if age <= 40:
        return 1
    if age <= 60:
        return 2
    return 3


def pct(n: int, total: int) -> float:
    if total == 0:
        return 0.0
    return float((Decimal(100 * n) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def listing_limit(text) -> int:
    v = leading_int(text) if text is not None else None
    if v is None or v == 0:
        return 100
    return max(1, min(500, v))
