"""Partner feeds: what counts as a row, what is set aside, and that layout doesn't matter."""

import re
from datetime import datetime

from tidewater.plans import jobs
from tidewater.sources import xml_feeds

#: Made-up feeds, some deliberately torn, with the rows that they hold and the texts that are set aside.
FEEDS = {
    "plain": ('<batch><row id="1" amount="2.50"/><row id="2" amount="-3"/></batch>', [(1, 1, 2.5), (2, 2, -3.0)], []),
    "layout": ("<?xml version='1.0'?>\n<!-- <row id='9'/> -->\n<batch>\n <row amount='2.50'\n id='1'></row><!-- x --><row amount='-3' id='2'/>\n</batch>\n", [(1, 1, 2.5), (2, 2, -3.0)], []),
    "missing": ('<batch note="x"><row/><row id="" amount="1"/><row id="3" amount="" other="z">text<row id="8"/></row></batch>', [(1, None, None), (2, None, 1.0), (3, 3, None)], []),
    "nested": ('<batch><group><row id="1"/></group><row id="2"/></batch>', [(1, 2, None)], []),
    "unreadable": ('<batch><row id="1.5"/><row id="9223372036854775808"></row><row id="7" amount="1,5"/><row id="4" amount="4"/></batch>', [(4, 4, 4.0)],
                   ['<row id="1.5"/>', '<row id="9223372036854775808"></row>', '<row id="7" amount="1,5"/>']),
    "torn": ('<batch><row id="1"/><row id="2"', [], [None]),
    "unclosed": ('<batch><row id="1"/>', [], [None]),
    "trailing": ('<batch><row id="1"/></batch><batch/>', [], [None]),
    "other root": ('<rows><row id="1"/></rows>', [], [None]),
    "no xml": ("id,amount\n1,2\n", [], [None]),
    "empty batch": ("<batch/>", [], []),
    "empty": ("", [], []),
    "accents": ('<batch><row id="1" name="é"/><row id="x" name="é">ü</row></batch>', [(1, 1, None)], ['<row id="x" name="é">ü</row>']),
}


def landed(spark, texts):
    return spark.createDataFrame([(name, datetime(2024, 1, 1), bytearray(text.encode())) for name, text in texts.items()], "path string, modified_at timestamp_ntz, content binary")


def test_rows_and_quarantine(spark):
    checked = xml_feeds.checked_rows(landed(spark, {name: feed[0] for name, feed in FEEDS.items()})).collect()
    for name, (text, rows, aside) in FEEDS.items():
        held = [r for r in checked if r.source_path == name]
        assert sorted((r.position, r.id, r.amount) for r in held if r.accepted) == rows, name
        assert sorted(r.raw_text for r in held if not r.accepted) == sorted(text if raw is None else raw for raw in aside), name


def test_landed_feeds(spark, sf01, tmp_path):
    current = {}
    for row in spark.read.parquet(f"{sf01}/landing_files.parquet").collect():
        if row.path.startswith("/lake/raw-ingestion-zone/partner/") and row.path.endswith(".xml"):
            current[row.path] = max(current.get(row.path, (datetime.min, b"")), (row.modified_at, bytes(row.content)))
    expected = [(path, n, int(row[0]), float(row[1])) for path, (_, content) in current.items()
                for n, row in enumerate(re.findall(r'<row id="(\d+)" amount="([\d.]+)"/>', content.decode()), 1)]
    assert expected and sorted(map(tuple, jobs.xml_feed_scan(spark, sf01, str(tmp_path)).collect())) == sorted(expected)
