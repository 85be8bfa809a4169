"""A deliberately simple, sequential re-implementation of the change-log rules.

It parses one line at a time with a hand-written scanner and replays changes
in order over a dict, so it shares no code or technique with the Spark jobs.
"""

from __future__ import annotations

import decimal
import json
import re

MARKER = re.compile(r"^(?:BEGIN|COMMIT)(?: \d+)?$")


def _ident(s: str, i: int) -> tuple[str, int] | None:
    if i < len(s) and s[i] == '"':
        j, out = i + 1, []
        while j < len(s):
            if s[j] == '"':
                if j + 1 < len(s) and s[j + 1] == '"':
                    out.append('"')
                    j += 2
                    continue
                return ("".join(out), j + 1) if out else None
            out.append(s[j])
            j += 1
        return None
    j = i
    while j < len(s) and not s[j].isspace() and s[j] not in '.:"':
        j += 1
    return (s[i:j], j) if j > i else None


def parse_header(line: str):
    if not line.startswith("table "):
        return None
    a = _ident(line, 6)
    if not a or a[1] >= len(line) or line[a[1]] != ".":
        return None
    b = _ident(line, a[1] + 1)
    if not b:
        return None
    rest = line[b[1]:]
    for op in ("INSERT", "UPDATE", "DELETE", "TRUNCATE"):
        head = f": {op}: "
        if rest.startswith(head):
            return a[0], b[0], op, rest[len(head):]
    return None


def _tokens(body: str):
    i, n = 0, len(body)
    while i < n:
        if body[i].isspace():
            i += 1
            continue
        for mark in ("old-key:", "new-tuple:"):
            if body.startswith(mark, i):
                yield (mark, None, None)
                i += len(mark)
                break
        else:
            start = i
            if body[i] == '"':
                j = i + 1
                while j < n:
                    if body[j] == '"' and j + 1 < n and body[j + 1] == '"':
                        j += 2
                    elif body[j] == '"':
                        break
                    else:
                        j += 1
                name_raw, i = body[start:j + 1], j + 1
                name = name_raw[1:-1].replace('""', '"')
            else:
                j = i
                while j < n and not body[j].isspace() and body[j] not in '["':
                    j += 1
                name, i = body[start:j], j
            if i >= n or body[i] != "[" or not name:
                i = start + 1
                while i < n and not body[i].isspace():
                    i += 1
                continue
            close = body.find("]:", i + 1)
            nl = body.find("\n", i + 1)
            if close < 0 or (0 <= nl < close) or close == i + 1:
                i += 1
                continue
            i = close + 2
            if i < n and body[i] == "'":
                j, out = i + 1, []
                while j < n:
                    if body[j] == "'" and j + 1 < n and body[j + 1] == "'":
                        out.append("'")
                        j += 2
                    elif body[j] == "'":
                        break
                    else:
                        out.append(body[j])
                        j += 1
                if j < n:
                    yield ("tok", name, "".join(out))
                    i = j + 1
                    continue
            j = i
            while j < n and not body[j].isspace():
                j += 1
            raw = body[i:j]
            if not raw:
                continue
            yield ("tok", name, None if raw == "null" else raw)
            i = j


def decode(line: str):
    h = parse_header(line)
    if not h or h[2] == "TRUNCATE":
        return None
    schema, table, op, body = h
    new, old, part = {}, None, "new"
    for kind, name, value in _tokens(body):
        if kind == "old-key:":
            old, part = {}, "old"
        elif kind == "new-tuple:":
            part = "new2"
        elif part == "old":
            old[name] = value
        else:
            new[name] = value
    if old is not None and part == "old":
        new = {}
    return schema, table, op, new, old


def distinct_lines(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def is_commit(data: str) -> bool:
    return re.fullmatch(r"COMMIT(?: \d+)?", data) is not None


def log_batch(lines, offset, limit):
    after = [r for r in lines if offset is None or r["seq"] > offset]
    if len(after) <= limit:
        return after
    end = limit
    while not is_commit(after[end - 1]["data"]) and end < len(after):
        end += 1
    return after[:end]


def cast(text, kind):
    if text is None:
        return None
    try:
        if kind == "bigint":
            return int(text.strip())
        if kind.startswith("decimal"):
            return decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        if kind == "boolean":
            t = text.strip().lower()
            return {"true": True, "t": True, "false": False, "f": False, "yes": True, "no": False, "y": True, "n": False, "1": True, "0": False}[t]
        if kind.startswith("timestamp"):
            import datetime as dt

            return dt.datetime.fromisoformat(text.strip())
    except (ValueError, KeyError, decimal.InvalidOperation):
        return None
    return text


def replay(snapshot: dict, types: dict, changes, key="cliente_id"):
    """Apply decoded changes in seq order to ``{key: row}``; returns the final dict."""
    table = {k: dict(v) for k, v in snapshot.items()}
    for _, op, cols, old in changes:
        k = cast(cols.get(key), "bigint")
        if k is None:
            continue
        if op == "DELETE":
            table.pop(k, None)
            continue
        okey = cast(old.get(key), "bigint") if old else None
        if okey is not None and okey != k:
            base = table.pop(okey, None) or {c: None for c in types}
        else:
            base = table.get(k) or {c: None for c in types}
        row = dict(base)
        for c, kind in types.items():
            if c in cols and cols[c] != "unchanged-toast-datum":
                row[c] = cast(cols[c], kind)
        row[key] = k
        table[k] = row
    return table


def to_json(cols: dict) -> str:
    return json.dumps(cols, ensure_ascii=False, sort_keys=True)
