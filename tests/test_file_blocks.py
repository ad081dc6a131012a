"""Block fingerprints of landed files against a plain loop over their versions."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.sources import blocks


def sha(data):
    return hashlib.sha256(data).digest()


def expected(rows, size):
    out, by_path = [], {}
    for path, time, content in rows:
        by_path.setdefault(path, []).append((time, bytes(content)))
    for path, held in by_path.items():
        former = None
        for version, (time, content) in enumerate(sorted(held), 1):
            parts = [content[i:i + size] for i in range(0, len(content), size)] or [b""]
            nodes = [sha(part) for part in parts]
            while len(nodes) > 1:
                nodes = [sha(nodes[i] + nodes[i + 1]) if i + 1 < len(nodes) else nodes[i] for i in range(0, len(nodes), 2)]
            changed = None
            if former is not None:
                changed = [i for i in range(max(len(parts), len(former))) if parts[i:i + 1] != former[i:i + 1]]
            out.append((path, time, version, len(parts), nodes[0].hex(), changed))
            former = parts
    return sorted(out)


def test_versions_and_changed_blocks(spark):
    day = lambda n: datetime(2024, 1, n)
    # Made-up files: grown, shrunk, unchanged, emptied, landed twice at one time, and one that lands very often.
    rows = [("/a", day(1), b"aaaabbbbcc"), ("/a", day(2), b"aaaaBbbbcc"), ("/a", day(3), b"aaaaBbbbccccdd"), ("/a", day(4), b"aaaa"), ("/a", day(5), b"aaaa"), ("/a", day(6), b""),
            ("/b", day(1), b"\xffz"), ("/b", day(1), b"\x01z"), ("/b", day(1), b"\x01"), ("/c", day(3), b""), ("/d", day(2), b"x" * 4 * 7 + b"y"),
            *(("/hot", datetime(2024, 2, 1, n // 60, n % 60), b"%d" % (n // 3) * 5) for n in range(300))]
    landed = spark.createDataFrame([(p, t, bytearray(c)) for p, t, c in rows], "path string, modified_at timestamp_ntz, content binary").repartition(5)
    found = blocks.changed_blocks(blocks.file_versions(landed, 4))
    assert sorted(map(tuple, found.collect())) == expected(rows, 4)
    assert blocks.changed_blocks(blocks.file_versions(landed.limit(0), 4)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_landed_files(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/landing_files.parquet").select("path", F.col("modified_at").cast("timestamp_ntz"), "content").collect()]
    assert sorted(map(tuple, jobs.file_block_hashes(spark, f"{data_root}/{folder}").collect())) == expected(rows, blocks.BLOCK_BYTES)
