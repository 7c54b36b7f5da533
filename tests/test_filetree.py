"""File-tree roll-up against a plain-Python recursion over the same entries."""

import hashlib
import os

import pyarrow.parquet as pq

from tests.compare import diff, norm
from vlake.functions.checksums import crc32c
from vlake.operators.filetree import directory_rollup


def _brute_rollup(rows):
    def fp(r):
        return "/" + r["name"] if r["path"] == "/" else r["path"] + "/" + r["name"]

    kids = {}
    for r in rows:
        kids.setdefault((r["dataset_id"], r["path"]), []).append(r)
    memo = {}

    def value(r):
        if r["is_file_ref"]:
            return (r["size"] or 0, r["checksum_md5"], r["checksum_crc32c"])
        key = (r["dataset_id"], fp(r))
        if key not in memo:
            ch = [value(k) for k in kids.get(key, [])]
            size = sum(c[0] for c in ch)
            md5s = sorted(c[1].lower() for c in ch if c[1])
            crcs = sorted(c[2].lower() for c in ch if c[2])
            memo[key] = (size, hashlib.md5("".join(md5s).encode()).hexdigest(),
                         format(crc32c("".join(crcs).encode()), "x"))
        return memo[key]

    return [(r["dataset_id"], r["file_id"], fp(r), *value(r)) for r in rows if not r["is_file_ref"]]


def test_crc32c_check_value():
    assert crc32c(b"123456789") == 0xE3069283
    assert crc32c(b"") == 0


def test_rollup_matches_recursion(spark):
    for sf in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], sf, "dir_entry.parquet")
        rows = pq.read_table(path).to_pylist()
        expected = [tuple(norm(x) for x in r) for r in _brute_rollup(rows)]
        got = [tuple(norm(x) for x in r) for r in directory_rollup(spark.read.parquet(path)).collect()]
        a, b = diff(got, expected)
        assert not a and not b, (a, b)


def test_rollup_small_tree(spark):
    rows = [
        ("d1", True, "/", "a", "ds", "t", None, None, None),
        ("d2", False, "/a", "b", "ds", "t", None, None, None),
        ("f1", True, "/a/b", "x.txt", "ds", "t", "0000000a", "BB", 5),
        ("f2", True, "/a/b", "y.txt", "ds", "t", "0000000b", "aa", None),
        ("f3", True, "/a", "z.txt", "ds", "t", None, "", 7),
        ("d3", False, "/a", "empty", "ds", "t", None, None, None),
    ]
    cols = "file_id string, is_file_ref boolean, path string, name string, dataset_id string, " \
           "load_tag string, checksum_crc32c string, checksum_md5 string, size bigint"
    df = spark.createDataFrame(rows, cols)
    # d1 is a file-typed row here, so the only directories are d2 and d3.
    got = {r["file_id"]: r for r in directory_rollup(df).collect()}
    assert got["d2"]["size"] == 5
    assert got["d2"]["checksum_md5"] == hashlib.md5(b"aabb").hexdigest()
    assert got["d2"]["checksum_crc32c"] == format(crc32c(b"0000000a0000000b"), "x")
    assert got["d3"]["size"] == 0
    assert got["d3"]["checksum_md5"] == hashlib.md5(b"").hexdigest()
    assert got["d3"]["checksum_crc32c"] == "0"
