"""The malformed-line report against plain-Python rules over the sf0.001 tables."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from fieldwork.functions.numeric import NUMBER
from fieldwork.plans import lines

FIELD = re.compile(rf"^ *{NUMBER} *$")
TIME = re.compile(r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})$")


def _cover_ok(line):
    parts = line.split(",")
    if len(parts) != 55 or not all(FIELD.match(p) for p in parts):
        return False
    last = float(parts[-1])
    return last == int(last) and 1 <= last <= 7


def _connection_ok(line):
    parts = line.split(",")
    return len(parts) == 42 and all(FIELD.match(p) for p in [parts[0]] + parts[4:41])


def _torque_ok(line):
    parts = line.split(",")
    if len(parts) not in (5, 6) or not all(FIELD.match(p) for p in parts[:5]):
        return False
    if len(parts) == 6:
        m = TIME.match(parts[5].strip(" "))
        if not m:
            return False
        try:
            dt.datetime(*[int(g) for g in m.groups()])
        except ValueError:
            return False
    return True


def test_bad_line_report_matches_python(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    want = set()
    for table, ok in (("cover_lines", _cover_ok), ("connection_lines", _connection_ok),
                      ("torque_lines", _torque_ok)):
        for r in pq.read_table(os.path.join(d, f"{table}.parquet")).to_pylist():
            if not ok(r["line"]):
                want.add((table, r["line_id"], r["line"]))
    got = [(r.table_name, r.line_id, r.line) for r in lines.bad_line_report(spark, d).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
