"""Jobs without a SQL statement, checked against plain-Python versions over
the same Parquet rows."""

import json
import os
import uuid

import pyarrow.parquet as pq

from tests.compare import diff, norm
from vlake.plans import objects, transactions


def _rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


def test_object_descriptor_merge(spark):
    for root in _roots():
        desc = {}
        for r in _rows(root, "dir_entry"):
            desc.setdefault(r["file_id"], []).append(
                (r["name"], r["size"], None, "file" if r["is_file_ref"] else "directory",
                 r["checksum_md5"], r["checksum_crc32c"]))
        for r in _rows(root, "file_meta"):
            desc.setdefault(r["file_id"], []).append(
                (r["gspath"].rsplit("/", 1)[-1], r["size"], r["mime_type"], "file",
                 r["checksum_md5"], r["checksum_crc32c"]))
        expected = []
        for fid, ds in desc.items():
            def distinct(i, lower=False):
                return {(d[i].lower() if lower else d[i]) for d in ds if d[i] not in (None, "")}
            reasons = [name for name, i, low in [("name", 0, False), ("size", 1, False), ("mime_type", 2, False),
                                                 ("file and directory", 3, False), ("md5", 4, True),
                                                 ("crc32c", 5, True)] if len(distinct(i, low)) > 1]
            expected.append((fid, len(ds), bool(reasons), tuple(reasons)))
        got = [(r["object_id"], r["descriptors"], r["conflict"], tuple(r["conflicts"]))
               for r in objects.object_descriptor_merge(spark, root).collect()]
        assert diff(got, expected) == ([], [])


def test_bulk_file_load(spark):
    for root in _roots():
        lines = {tuple(sorted(r.items())): r for r in _rows(root, "landing") if r["strategy"] == "file_load"}
        per_req, bad = {}, {}
        for r in lines.values():
            req = r["request_id"]
            per_req.setdefault(req, 0)
            try:
                obj = json.loads(r["line"])
            except ValueError:
                obj = None
            ok = isinstance(obj, dict) and isinstance(obj.get("sourcePath"), str) \
                and isinstance(obj.get("targetPath"), str)
            bad[req] = bad.get(req, 0) + (0 if ok else 1)
        entries = {}
        for e in _rows(root, "dir_entry"):
            if e["is_file_ref"]:
                p = "/" + e["name"] if e["path"] == "/" else e["path"] + "/" + e["name"]
                entries.setdefault(p, []).append(e)
        got = {(r["request_id"], r["target_path"]): (r["state"], r["file_id"])
               for r in objects.bulk_file_load(spark, root).collect()}
        for (req, path), (state, fid) in got.items():
            if bad[req]:
                assert state == "not_tried" and fid is None
                continue
            held = entries.get(path, [])
            assert state in ("succeeded", "failed")
            if state == "succeeded" and held:
                assert fid in {e["file_id"] for e in held}
            if state == "succeeded" and not held:
                uuid.UUID(fid)
            if state == "failed":
                assert held and fid is None


def test_journal_history(spark):
    for root in _roots():
        log = _rows(root, "txlog")
        status = {}
        for r in log:
            status.setdefault(r["transaction_id"], set()).add(r["status"])
        failed_flights = {r["lock"] for r in log if r["lock"] and "rolled_back" in status[r["transaction_id"]]
                          and "committed" not in status[r["transaction_id"]]}
        got = transactions.journal_history(spark, root).collect()
        assert not [r for r in got if json.loads(r["mutation"]).get("FLIGHT_ID") in failed_flights]
        per = {}
        for r in got:
            per.setdefault(r["resource_key"], []).append(r["position"])
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())
        kept = {tuple(sorted((k, norm(v)) for k, v in r.items())) for r in log}
        assert len(got) <= len(kept)
