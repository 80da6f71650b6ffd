"""A small sequential CSV reader for tests: one character at a time, one file at a time.

It states the loader's dialect independently of the Spark implementation, so the
two can be compared on the same lines.
"""

from __future__ import annotations

BOM = "\ufeff"
SPACE = " \t"


def parse_file(lines: list[tuple[int, str]]) -> list[tuple[int, list[str] | None]]:
    """Records of one file, header first: ``(first line_no, fields or None when quoting is broken)``.

    Reading stops after the first record with broken quoting.
    """
    lines = sorted(dict(lines).items())
    if lines and lines[0][1].startswith(BOM):
        lines[0] = (lines[0][0], lines[0][1][1:])
    out: list[tuple[int, list[str] | None]] = []
    i = 0
    while i < len(lines):
        line_no, text = lines[i]
        if text == "":
            i += 1
            continue
        fields: list[str] = []
        cell = ""
        state = "start"  # start, plain, quoted, quote_seen, closed
        broken = False
        while True:
            for ch in text:
                if state == "start":
                    if ch in SPACE:
                        cell += ch
                    elif ch == '"':
                        cell, state = "", "quoted"
                    elif ch == ",":
                        fields.append("")
                        cell = ""
                    else:
                        cell, state = cell + ch, "plain"
                elif state == "plain":
                    if ch == ",":
                        fields.append(cell.strip(SPACE))
                        cell, state = "", "start"
                    elif ch == '"':
                        broken = True
                        break
                    else:
                        cell += ch
                elif state == "quoted":
                    if ch == '"':
                        state = "quote_seen"
                    else:
                        cell += ch
                elif state == "quote_seen":
                    if ch == '"':
                        cell, state = cell + '"', "quoted"
                    elif ch == ",":
                        fields.append(cell)
                        cell, state = "", "start"
                    elif ch in SPACE:
                        state = "closed"
                    else:
                        broken = True
                        break
                elif state == "closed":
                    if ch == ",":
                        fields.append(cell)
                        cell, state = "", "start"
                    elif ch not in SPACE:
                        broken = True
                        break
            if broken:
                break
            if state == "quoted":
                i += 1
                if i >= len(lines):
                    broken = True
                    break
                cell += "\n"
                text = lines[i][1]
                continue
            break
        if broken:
            out.append((line_no, None))
            return out
        fields.append(cell.strip(SPACE) if state in ("start", "plain") else cell)
        out.append((line_no, fields))
        i += 1
    return out
