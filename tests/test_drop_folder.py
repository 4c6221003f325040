"""Files in a drop folder, read by pattern."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest

from eventpipe.sources.drop_folder import load_drop_folder, stored_path

LINES = [f"line {i} é" for i in range(3000)]
FILES = {
    "plain.log": (b"\xef\xbb\xbfa\r\n\r\nb\rc\n", ["a", "", "b", "c"]),
    "a b/100%25 é+ü.log": (b"spaced", ["spaced"]),
    "_hidden/.dot": (b"\n", [""]),
    "empty": (b"", []),
    "x[1]*{y}?:z": (b"odd", ["odd"]),
    "deep/packed.gz": (gzip.compress(b"one\ntwo"), ["one", "two"]),
    "deep/packed.bz2": (bz2.compress(b"three\n"), ["three"]),
    "deep/not packed.zst": (b"text", ["text"]),
    "large.log": ("\n".join(LINES).encode(), LINES),
}


@pytest.fixture()
def folder(scratch):
    for name, (data, _) in FILES.items():
        path = f"{scratch}/drop/{stored_path('my_bucket', name)}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(data)
    return f"{scratch}/drop"


def expected(*names):
    return sorted(("my_bucket", name, i + 1, line) for name in names for i, line in enumerate(FILES[name][1]))


def test_names_and_lines_survive(spark, folder, scratch):
    # Small blocks cut the large file into many.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = load_drop_folder(spark, folder, f"{scratch}/landing")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, lines.collect())) == expected(*FILES)
    assert load_drop_folder(spark, folder, f"{scratch}/landing").count() == lines.count()


def test_patterns(spark, folder, scratch):
    patterns = ("my_bucket/deep/*.gz", "my_bucket/deep", "my_bucket/_hidden/*", "my_bucket/a b/100%25 é+ü.log", "my_bucket/empty")
    lines = load_drop_folder(spark, f"file://{folder}/", f"{scratch}/landing", patterns)
    names = [name for name in FILES if name.startswith(("deep", "_hidden", "a b"))]
    assert sorted(map(tuple, lines.collect())) == expected(*names)
    os.makedirs(f"{folder}/my_bucket/nothing")
    for missing in ("my_bucket/absent.log", "my_bucket/*.csv", "my_bucket/nothing"):
        with pytest.raises(FileNotFoundError):
            load_drop_folder(spark, folder, f"{scratch}/other", ("my_bucket/*", missing))
