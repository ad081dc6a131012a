"""Operators that judge, change or encode each text on its own."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tidewater.llm import byte_pairs, html_text, line_rules, neighbour_vote, pseudonyms, toxic_spans

DOCS = "doc_id long, text string, score string, text_crc32 int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KEY = b"a key for tests only"
#: Null, empty, blank, repeated and very long texts, with ties and odd characters; all made up for the tests.
ODD = [None, "", "  \n\t ", "one", "one", "é½  中文 x\x85y", "same line here.\nsame line here.\n\n#$ | <b>", "a b c d e f g h " * 4, "word " * 30_000,
       "x" * 5_000, "=" * 999 + " " * 77 + "end ", "<|endoftext|> don't 's'll 12345", "中国人民" * 200]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i if i else None, text, "clash", 1) for i, text in enumerate(ODD)] + [(1, "", "clash", 1)], DOCS)


def by_text(docs, result):
    """Results in the order of ODD, by id."""
    rows = {row["doc_id"]: row for row in result.collect()}
    assert len(rows) == len(ODD)
    return [rows[i if i else None] for i in range(len(ODD))]


def repeated_words(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    return len({i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(8)})


def test_line_measures_match_a_plain_count(odd):
    for text, row in zip(ODD, by_text(odd, line_rules.clean_by_lines(odd))):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == repeated_words(words)
        assert not (row.base_failed and row.kept)


def test_bad_lines_go_and_bad_documents_are_rejected(spark):
    prose = "This is a plain sentence with enough words to count as prose, and it ends well."
    texts = [f"{prose}\nAll rights reserved.\nHome | About | Help | Login\n{prose[::-1]}.", "\n".join(f"Item{i} | Item{i + 1} | Item{i + 2} | more" for i in range(20))]
    good, menu = line_rules.clean_by_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert good.kept and good.cleaned_text == f"{prose}\n{prose[::-1]}."
    assert not menu.kept and not menu.base_failed and menu.cleaned_text == ""


def test_article_text_without_page_furniture(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body><header><a href=/>Site</a></header><nav><a href=/a>Menu</a></nav>
        <div class="cookie-notice">We use cookies on this site to make it work for you and others.</div>
        <article><h1>A &amp; B</h1><p>First   words of <b>the
        article</b> with some length.</p><p>Short.</p><aside>An aside that is not part of it.</aside></article>
        <div class=comments><p>A reader wrote a rather long comment under the article here.</p></div><form><p>Your name and address please</p></form>
        <footer>&copy; Site</footer><script>var a = "<p>no</p>";</script>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p"), (5, "u", "<article><p>" + "long text " * 50_000)]
    texts = {r.page_id: r for r in html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1].text == "A & B\nFirst words of the article with some length.\nShort."
    assert [texts[i].text for i in (2, 3, None)] == ["", "", ""]
    assert texts[5].n_chars == 499_999


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 100, 365):
        assert sorted(pseudonyms.permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_no_part_of_a_long_secret_survives():
    secret = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=400))  # made up for the test
    hidden = pseudonyms.pseudonymise(f"token={secret}", KEY)[0].removeprefix("token=")
    same = "".join("x" if a == b else " " for a, b in zip(secret, hidden))
    assert len(hidden) == 400 and same.count("x") < 50 and max(map(len, same.split())) < 6


def test_pseudonyms_keep_format_and_link_equal_values(odd, spark):
    # All values are invented.
    values = ["4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "+1 (555) 010-7788", "10.20.130.240", "jane.doe@mail.example.com", "1999-12-31", "123-45-6789", "0123456789abcdef" * 2]
    text = "; ".join(values)
    first, found = pseudonyms.pseudonymise(text, KEY)
    assert found == len(values) and len(first) == len(text)
    new = first.split("; ")
    assert not set(new) & set(values)
    assert pseudonyms.pseudonymise(f"Again {values[0]}.", KEY)[0] == f"Again {new[0]}."
    digits = new[0].replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    for plain in ("version 4.0.1", "order 4111111111111112", "on 2023-02-30", "999.1.1.1"):
        assert pseudonyms.pseudonymise(plain, KEY) == (plain, 0)
    same = pseudonyms.pseudonymise_documents(odd, KEY)
    assert same.columns == odd.columns and same.exceptAll(odd).isEmpty()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise_documents(odd, b"short")


@pytest.mark.parametrize("lead, value", [("apikey=", "hunterhunter"), ("PassWord: ", "correcthorse"), ("key ", "sk-abcdefghijklmnopqrst"), ("key ", "ghp_abcdefghijklmnopqrst")])
def test_credentials_without_digits_are_replaced(lead, value):
    # The credentials are made up for this test.
    text, found = pseudonyms.pseudonymise(f"Use {lead}{value} here", KEY)
    assert found == 1 and value[-12:] not in text and len(text) == len(f"Use {lead}{value} here")


def test_byte_pairs_match_the_public_encoder_and_round_trip(odd):
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    held = byte_pairs.BytePairs(ranks)
    public = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=held.ranks, special_tokens={})
    for text, row in zip(ODD, by_text(odd, byte_pairs.encode_documents(odd, ranks))):
        ids = public.encode_ordinary(text or "")
        assert (row.n_tokens, bytes(row.ids)) == (len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        assert bytes(row.decoded) == (text or "").encode()
    with pytest.raises(ValueError):
        held.decode([(60_000).to_bytes(4, "little")])


def test_models_separate_held_out_documents(spark, data_root):
    tables = [spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels")]
    for score, label, most_wrong in ((neighbour_vote.score_quality, "quality", 0.02), (toxic_spans.score_toxicity, "toxic", 0.05)):
        held = score(*tables).where("held_out").join(tables[1], "doc_id")
        assert held.where(f"predicted <> {label}").count() <= most_wrong * held.count()


def test_models_take_odd_texts_and_missing_labels(odd, spark):
    labels = spark.createDataFrame([(3, 1, 0), (4, None, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")
    for score in (neighbour_vote.score_quality, toxic_spans.score_toxicity):
        for known in (labels, labels.limit(0)):
            assert all(0 <= row.score <= 1 for row in by_text(odd, score(odd, known)))


def test_empty_tables_give_empty_results(odd):
    none, ranks = odd.limit(0), byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for result in (line_rules.clean_by_lines(none), pseudonyms.pseudonymise_documents(none, KEY), byte_pairs.encode_documents(none, ranks)):
        assert result.isEmpty()


def test_notices_do_not_cross_text_borders(spark):
    # Made-up texts: only together do the end of one and the start of the next make a notice.
    texts = ["A line of words that would end in click", " here starts another line of plain words", "Please click here now", "click hclick here"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id int, text string").coalesce(1)
    assert [r.n_lines_removed for r in line_rules.clean_by_lines(rows).orderBy("doc_id").collect()] == [0, 0, 1, 1]


def test_marginals_are_those_of_one_unbroken_chain():
    draw = np.random.default_rng(3)
    model = toxic_spans.Field(draw.normal(0, 0.6, 50), np.array([[1.5, -1.0], [-0.7, 1.2]]))
    first = np.cumsum([0, 1, 64, 0, 65, 500, 0, 128, 3])
    starts = draw.integers(0, 50, (first[-1], 6))
    marginal, pairs = model.marginals(starts, first)
    follows, expected, counted = np.exp(model.follows), [], np.zeros((2, 2))
    for begin, end in zip(first, first[1:]):
        state = np.stack([np.ones(end - begin), np.exp(model.starts[starts[begin:end]].sum(1))], 1)
        ahead, back = state.copy(), np.ones_like(state)
        for t in range(1, len(state)):
            ahead[t] *= ahead[t - 1] @ follows
            ahead[t] /= ahead[t].sum()
        for t in range(len(state) - 2, -1, -1):
            back[t] = follows @ (state[t + 1] * back[t + 1])
            back[t] /= back[t].sum()
            both = ahead[t][:, None] * follows * (state[t + 1] * back[t + 1])
            counted += both / both.sum()
        expected.extend((ahead * back)[:, 1] / (ahead * back).sum(1))
    assert np.allclose(marginal, expected) and np.allclose(pairs, counted)
