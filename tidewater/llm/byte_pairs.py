"""Byte-level BPE: texts to token ids and back, with recursive DuckDB queries.

Spark deals out the documents.  In each task DuckDB encodes the distinct words
it has not met yet: rows of token positions are joined to the merge table, and
the leftmost pair of least rank of each word is contracted until no pair is
left.  Decoding looks the ids up in the vocabulary and joins them in order.
"""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import filterfalse

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import small_batches
from tidewater.llm.worker import kept

#: Splits a text into the words that are encoded on their own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct runs in a Python worker's table.  A full table makes way for a new one, which takes over what is met again.
HELD_WORDS = 400_000
#: Words of more bytes are cut where no token can reach across, and contract every copy of a pair in one step.
LONG_WORD = 64
#: Texts encoded at once.
TEXTS = 500

ENCODED = "n_tokens long, ids binary, decoded binary"

WORDS_SQL = """
WITH RECURSIVE step(word, ids, best) AS (
    SELECT word, ids, 0::BIGINT FROM start
    UNION ALL
    SELECT s.word,
           CASE WHEN b.best IS NULL THEN ids
                ELSE ids[:(b.best & 1048575) - 1] || [(b.best >> 20)::INT] || ids[(b.best & 1048575) + 2:] END,
           b.best
    FROM step s LEFT JOIN (
        SELECT word, min(merged::BIGINT << 20 | pos) AS best
        FROM (SELECT word, unnest(ids) AS token, unnest(ids[2:]) AS next, generate_subscripts(ids, 1) AS pos
              FROM step WHERE best IS NOT NULL)
        JOIN merges ON pair = token::BIGINT << 32 | next
        GROUP BY word) b ON b.word = s.word
    WHERE s.best IS NOT NULL)
SELECT word, ids FROM step WHERE best IS NULL ORDER BY word
"""

LONG_WORD_SQL = """
WITH RECURSIVE step(n, pos, token, open) AS (
    SELECT 0, pos, token, true FROM long_word
    UNION ALL
    SELECT n + 1, pos - skipped, CASE WHEN taken THEN low ELSE token END, low IS NOT NULL
    FROM (SELECT *, coalesce(lag(taken) OVER (ORDER BY pos), false) AS gone,
                 coalesce(sum(taken::INT) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT AS skipped
          FROM (SELECT *, merged IS NOT NULL AND merged = low
                       AND (pos - coalesce(max(CASE WHEN merged IS DISTINCT FROM low THEN pos END)
                                           OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING), -1)) % 2 = 1 AS taken
                FROM (SELECT *, min(merged) OVER () AS low
                      FROM (SELECT n, pos, token, lead(token) OVER (ORDER BY pos) AS next FROM step WHERE open AND n < 100)
                      LEFT JOIN merges ON pair = token::BIGINT << 32 | next)))
    WHERE NOT gone)
SELECT pos, token, open FROM step WHERE n = (SELECT max(n) FROM step) ORDER BY pos
"""

DECODE_SQL = """
SELECT array_to_string(list_select(getvariable('vocabulary'), ids), '') FROM encoded ORDER BY text
"""

#: A space before further white space or the end; elsewhere words can be cut at every space.
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = regex.compile(r" (?=\S)")
_WORD = regex.compile(PATTERN)


def load_ranks(path: str) -> bytes:
    """Read a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


class BytePairs:
    """Encoder and decoder of one rank table, with what it has met so far."""

    def __init__(self, ranks: bytes, held_words: int = HELD_WORDS) -> None:
        self.held_words = held_words
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = [self.ranks[bytes([i])] for i in range(256)]
        self.longest = max(map(len, self.ranks))
        self.runs: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        pairs = [((left << 32) | right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "100MB"})
        self._table("merges", pair=pa.array([p for p, _ in pairs], pa.int64()), merged=pa.array([r for _, r in pairs], pa.int32()))
        self._table("vocabulary", token=pa.array(self.ranks.values(), pa.int32()), bytes=pa.array([t.decode("latin-1") for t in self.ranks]))
        self.db.execute("SET VARIABLE vocabulary = (SELECT list(bytes ORDER BY token) FROM vocabulary)")

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty.

        Texts are cut before every space that starts a word; a run is known by
        what follows that space, so the first run of a text is encoded apart.
        """
        texts = [text or "" for text in texts]
        if len(self.runs) > self.held_words:
            self.runs, self.older = {}, self.runs
        first, unknown = {}, set()
        for text in texts:
            start, *runs = _runs(text)
            first[start] = _WORD.findall(start)
            unknown.update(filterfalse(self.runs.__contains__, runs))
        known = unknown & self.older.keys()
        self.runs.update((run, self.older[run]) for run in known)
        new = {run: _WORD.findall(" " + run) for run in unknown - known}
        words = self._learn({word for found in (first, new) for words in found.values() for word in words})
        self.runs.update((run, b"".join([words[word] for word in found])) for run, found in new.items())
        out = []
        for text in texts:
            start, *runs = _runs(text)
            out.append(b"".join([*(words[word] for word in first[start]), *map(self.runs.__getitem__, runs)]))
        return out

    def _learn(self, wanted: set[str]) -> dict[str, bytes]:
        """The ids of each word."""
        words, short = {}, []
        for word in wanted:
            data = word.encode()
            if word[:1] == " " and (ids := self.runs.get(word[1:])) is not None:
                words[word] = ids
            elif data in self.ranks:
                words[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) <= LONG_WORD:
                short.append((word, data))
            else:
                words[word] = b"".join(map(self._long_word, self._parts(data)))
        if short:
            self._table("start", word=pa.array(range(len(short)), pa.int32()), ids=pa.array([[self.bytes[b] for b in data] for _, data in short], pa.list_(pa.int32())))
            found = self.db.sql(WORDS_SQL).to_arrow_table()["ids"].combine_chunks()
            held, at = found.flatten().to_numpy().astype("<u4").tobytes(), (found.offsets.to_numpy() - found.offsets[0].as_py()) * 4
            words.update((word, held[a:b]) for (word, _), a, b in zip(short, at[:-1].tolist(), at[1:].tolist()))
        return words

    def _parts(self, data: bytes) -> list[bytes]:
        """Cut a long word at the places that no token in it spans; no merge can reach across them."""
        reach, parts, start = 0, [], 0
        for i in range(len(data)):
            if i and reach <= i:
                parts.append(data[start:i])
                start = i
            reach = max([reach, *(i + n for n in range(2, self.longest + 1) if data[i:i + n] in self.ranks)])
        return [*parts, data[start:]]

    def _long_word(self, data: bytes) -> bytes:
        """Contract all copies of the least pair at once, from the left: new pairs never rank below it."""
        if data in self.ranks:
            return self.ranks[data].to_bytes(4, "little")
        pos, token, open_ = pa.array(range(len(data)), pa.int32()), pa.array([self.bytes[b] for b in data], pa.int32()), True
        while open_:
            self._table("long_word", pos=pos, token=token)
            step = self.db.sql(LONG_WORD_SQL).to_arrow_table().combine_chunks()
            pos, token, open_ = step["pos"], step["token"], step["open"][0].as_py()
        return token.to_numpy().astype("<u4").tobytes()

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes of each text, its tokens taken in order; ids outside the vocabulary raise ValueError."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < len(self.ranks):
            raise ValueError("a token id is not in the vocabulary")
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int32)
        self.db.register("encoded", pa.table({"text": np.arange(len(encoded)), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids + 1))}))
        return [latin.encode("latin-1") for (latin,) in self.db.execute(DECODE_SQL).fetchall()]


def _runs(text: str) -> list[str]:
    """Cut a text before every space that starts a word; that space is left out."""
    return _CUT.split(text) if _ODD_SPACE.search(text) else text.split(" ")


def _pairs_of(ranks: bytes, held_words: int) -> BytePairs:
    """The worker's encoder for a rank file, made once."""
    return kept(("byte pairs", hashlib.sha256(ranks).digest(), held_words), lambda: BytePairs(ranks, held_words))


def encoding(text: Column, ranks: bytes, held_words: int = HELD_WORDS) -> Column:
    """Struct of the token count, the ids and the bytes decoded from them (see ``ENCODED``).

    Null counts as empty: no tokens.  Special tokens in a text are ordinary text.
    """

    def encode(column: pa.Array) -> pa.Array:
        pairs, ids, texts = _pairs_of(ranks, held_words), [], []
        for at in range(0, len(column), TEXTS):
            part = pairs.encode(column.slice(at, TEXTS).to_pylist())
            ids += part
            texts += pairs.decode(part)
        return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.binary())],
                                          ["n_tokens", "ids", "decoded"])

    return F.arrow_udf(encode, ENCODED)(text)


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", held_words: int = HELD_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` and the ``decoded`` bytes.

    ``held_words`` bounds a worker's word table: fewer take less memory and more time.
    Repeated rows are encoded alike, other columns are left out, and an empty
    table gives an empty one.
    """
    return small_batches(docs).select("doc_id", encoding(F.col(text), ranks, held_words).alias("e")).select("doc_id", "e.*")
