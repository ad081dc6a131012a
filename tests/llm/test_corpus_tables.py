"""Operators that compare documents with each other or with another table."""

import base64
import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tidewater.llm import benchmark_leaks, capture_archive, near_copies, pseudonyms, shards, tables
from tidewater.session import new_work_dir

DOCS = "doc_id long, text string, shard string, row int, n int"


def docs_of(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 0, 0) for i, text in texts], DOCS)


def words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5_000)}" for _ in range(count)]


def changed(text, seed, count):
    draw, out = random.Random(seed), list(text)
    for _ in range(count):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**9)}"
    return out


def exact_components(texts, size):
    """Least linked id of every document, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    root = {i: i for i in sets}
    moved = True
    while moved:
        moved = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[b], moved = root[a], True
    return root


def test_near_copies_match_all_pairs(spark):
    base = words(1, 200)
    chain, texts = base, []
    for i in range(25):  # copies that drift apart
        chain = changed(chain, i, 2)
        texts.append((i, " ".join(chain)))
    texts += [(100 + i, " ".join(changed(base, 50 + i, i))) for i in range(12)]
    texts += [(200 + i, " ".join(words(i, 60))) for i in range(10)]
    texts += [(300, None), (301, ""), (302, "  "), (303, "One Two"), (304, "one two"), (305, "one"), (306, " ".join(base).upper().replace("W", "w")), (307, " ".join(words(1, 30_000)))]
    got = {row.doc_id: row for row in near_copies.near_copies(docs_of(spark, texts), size=4).collect()}
    assert {i: row.component_id for i, row in got.items()} == exact_components(texts, 4)
    assert all(row.kept == (row.component_id == i) for i, row in got.items())
    kept = near_copies.drop_near_copies(docs_of(spark, texts), size=4)
    assert kept.columns == DOCS.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert {row.doc_id for row in kept.collect()} == {i for i, row in got.items() if row.kept}


def planned_comparisons(tasks):
    """Pairs with different labels that meet in search tasks."""
    total = 0
    for task in tasks.groupBy("task", "part", "label").count().groupBy("task").agg(F.collect_list(F.struct("part", "label", "count")).alias("held")).collect():
        sides = [[row for row in task.held if row.part == part] for part in (task.task.one, task.task.two)]
        pairs = sum(a["count"] * b["count"] for a in sides[0] for b in sides[1] if a.label != b.label)
        total += pairs if task.task.one != task.task.two else pairs // 2
    return total


def test_every_edited_copy_is_linked_to_its_original(spark, monkeypatch):
    tasks = []

    def stored(df, label):
        out = tables.stored(df, label)
        if label == "search-tasks":
            tasks.append(out)
        return out

    monkeypatch.setattr(near_copies, "stored", stored)
    original = words(11, 250)  # copies are close to the original, but not to each other
    texts = [(0, " ".join(original))] + [(1 + i, " ".join(changed(original, i, 4))) for i in range(1000)]
    texts += [(2000 + i, " ".join(changed(original, 5000 + i, 9))) for i in range(10)]
    got = {row.doc_id: row.component_id for row in near_copies.near_copies(docs_of(spark, texts), size=5).collect()}
    assert got == exact_components(texts, 5)
    assert 0 < sum(map(planned_comparisons, tasks)) < len(texts) ** 2 / 2 / 10


def test_near_copies_without_ids_or_rows(spark):
    rows = docs_of(spark, [(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e")])
    assert Counter((r.doc_id, r.component_id, r.kept) for r in near_copies.near_copies(rows).collect()) == {(None, None, True): 2, (1, 1, True): 2}
    assert near_copies.near_copies(rows.limit(0)).isEmpty()


def test_leaks_are_found_despite_replaced_words(spark):
    item, other = words(7, 40), words(8, 30)
    fifth = [f"no{i}" if i % 5 == 0 else word for i, word in enumerate(item)]
    texts = [(1, " ".join(words(1, 300) + item + words(2, 50))), (2, "\n".join(words(3, 20) + fifth)), (3, " ".join(item[:20] + words(4, 90))), (4, " ".join(words(5, 400))),
             (5, None), (6, ""), (None, " ".join(item)), (8, " ".join(other).upper()), (9, "here Four words in place too")]
    items = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, "too short"), (4, "four words in place"), (None, " ".join(item)), (0, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.place, round(r.overlap, 2)) for r in benchmark_leaks.find_leaks(docs_of(spark, texts), items).collect()}
    assert found == {(1, 0): (300, 1.0), (2, 0): (20, 0.8), (3, 0): (0, 0.5), (8, 1): (0, 1.0), (9, 4): (1, 1.0)}
    assert {r.doc_id for r in benchmark_leaks.drop_leaks(docs_of(spark, texts), items).collect()} == {4, 5, 6, None}
    assert benchmark_leaks.find_leaks(docs_of(spark, texts), items.limit(0)).isEmpty()


def test_quotes_with_replaced_words_are_found(spark):
    item, short = words(21, 60), words(22, 10)
    quotes = [(n, quoted, pair) for n, quoted in ((10, short), (13, item[20:33])) for pair in combinations(range(n), 2)]
    texts = [(i, " ".join(["before"] * 5 + [f"no{k}" if k in pair else word for k, word in enumerate(quoted)] + ["after"] * 5)) for i, (_, quoted, pair) in enumerate(quotes)]
    items = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(short))], "item_id long, text string")
    found = {r.doc_id for r in benchmark_leaks.find_leaks(docs_of(spark, texts), items).collect()}
    recall = {n: sum(i in found for i, quote in enumerate(quotes) if quote[0] == n) / sum(quote[0] == n for quote in quotes) for n in (10, 13)}
    assert recall[10] > 0.95 and recall[13] == 1


def test_rows_keep_columns_with_dots(spark):
    rows = spark.createDataFrame([(1, "a b c d e", 7), (2, "a b c d e", 8), (3, "some benchmark item here", 9)], "doc_id long, text string, `a.b` int")
    assert sorted(r["a.b"] for r in near_copies.drop_near_copies(rows).collect()) == [7, 9]
    items = spark.createDataFrame([(1, "benchmark item here")], "item_id long, text string")
    assert sorted(r["a.b"] for r in benchmark_leaks.drop_leaks(rows, items).collect()) == [7, 8]
    assert sorted(r["a.b"] for r in pseudonyms.pseudonymise_documents(rows, b"a key for the tests").collect()) == [7, 8, 9]


def test_leak_search_runs_no_python(spark, capsys):
    benchmark_leaks.find_leaks(docs_of(spark, [(1, "a")]), spark.createDataFrame([(1, "b")], "item_id long, text string")).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("copies", [0, 5, 120])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    texts = [(i, f"text {i}") for i in range(200)] + [(500 + i, f"copy {i // 3}") for i in range(60)] + [(900 + i, "hot") for i in range(copies)] + [(None, None), (None, ""), (7, "text 7")]
    dealt = shards.deal_shards(docs_of(spark, texts), 8).collect()
    load = Counter(row.shard for row in dealt)
    assert len(dealt) == len(texts) and max(load.values()) - min(load.values()) <= 1
    for shard in load:
        assert sorted(row.slot for row in dealt if row.shard == shard) == list(range(load[shard]))
    homes = {}
    for row in dealt:
        if row.doc_id and 500 <= row.doc_id < 560:
            homes.setdefault((row.doc_id - 500) // 3, set()).add(row.shard)
    assert sum(len(home) == 1 for home in homes.values()) >= 15
    assert shards.deal_shards(docs_of(spark, texts).limit(0), 8).isEmpty()


def test_archive_round_trip(spark):
    rows = [(1, "http://a.example.com/x?q=1", "<p>é</p>"), (2, "http://a.example.com/x?q=1", "same"), (3, "http://b.example.com", "same"), (4, None, None), (5, "http://[bad", ""),
            (6, "u\r\nWARC-Type: x", "long " * 100_000), (None, "http://a.example.com/", "same")]
    pages = spark.createDataFrame([(*row, 1) for row in rows], "page_id long, url string, html string, offset int")
    got = {r.page_id: r for r in capture_archive.archive_round_trip(spark, pages, new_work_dir(spark, "archive-test")).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
    assert capture_archive.archive_round_trip(spark, pages.limit(0), new_work_dir(spark, "archive-test")).isEmpty()


def test_lookup_finds_only_the_urls_asked_for(spark, monkeypatch):
    monkeypatch.setattr(capture_archive, "BLOCK_ROWS", 3)
    pages = spark.createDataFrame([(i, f"http://h{i % 7}.example.com/{i % 20}", str(i)) for i in range(140)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "lookup-test")
    parts = capture_archive.write_index(capture_archive.write_archives(pages, folder), folder)
    wanted = spark.createDataFrame([("http://h3.example.com/3",), ("http://h3.example.com/3",), ("http://none.example.com/",)], "url string")
    found = capture_archive.look_up(wanted, parts, folder)
    assert sorted(r.page_id for r in found.collect()) == [i for i in range(140) if i % 7 == 3 and i % 20 == 3]
