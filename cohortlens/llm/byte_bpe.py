"""Byte-level BPE encoding and decoding by recursive queries.

Each task runs an in-process DuckDB over the distinct word pieces of its own
partition. A recursive query unfolds every piece into one row per token position,
joins neighbouring tokens with the merge table and contracts the leftmost pair of
least rank, until no pair of the piece can merge. Decoding joins ids with the
vocabulary and aggregates their bytes in order.

A vocabulary is a ``.tiktoken`` rank file, read once by the driver and sent along
with the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import row_slices, table

#: How the public byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks remembered by a Python worker before it starts afresh, and pieces per recursive query.
REMEMBERED = 600_000
PIECES_PER_QUERY = 50_000
#: Longer pieces (runs without blanks) are contracted by a heap, as a query would keep every step of them.
LONGEST_IN_QUERY = 1_000

_LOOSE_BLANKS = re.compile(r"\s (?:\s|\Z)")

ENCODE = """
WITH RECURSIVE state(piece, tokens) AS (
    SELECT piece, tokens FROM pieces
    UNION ALL
    SELECT state.piece, list_concat(tokens[:(best & 4294967295) - 1], [(best >> 32)::INTEGER], tokens[(best & 4294967295) + 2:])
    FROM state JOIN (
        SELECT piece, min(token::BIGINT << 32 | position) AS best
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS position,
                unnest(list_transform(list_zip(tokens[:-2], tokens[2:]), lambda pair: pair[1]::BIGINT << 32 | pair[2])) AS pair
            FROM state
        ) JOIN merges USING (pair)
        GROUP BY piece
    ) leftmost ON leftmost.piece = state.piece
)
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM state GROUP BY piece
"""

DECODE = """
SELECT row, unhex(array_to_string(list(bytes ORDER BY position), '')) AS bytes
FROM (SELECT row, unnest(tokens) AS token, unnest(range(len(tokens))) AS position FROM encoded)
LEFT JOIN vocabulary USING (token)
GROUP BY row
"""


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file's content; by default the byte-level vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def chunks(text: str) -> list[str]:
    """The text cut before single spaces that begin a word; no token crosses such a cut."""
    parts = re.split(r" (?=\S)", text) if _LOOSE_BLANKS.search(text) else text.split(" ")
    return [parts[0], *[" " + part for part in parts[1:]]]


def contract(tokens: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """The query's rule for one long piece: merge the leftmost pair of least rank until none is left."""
    after = list(range(1, len(tokens) + 1))
    before = list(range(-1, len(tokens) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < len(tokens) and (pair := tokens[at] + tokens[after[at]]) in ranks:
            heapq.heappush(heap, (ranks[pair], at, pair))

    for at in range(len(tokens)):
        offer(at)
    while heap:
        _, at, pair = heapq.heappop(heap)
        right = after[at]
        # an entry is stale once either side has merged
        if not tokens[at] or right >= len(tokens) or tokens[at] + tokens[right] != pair:
            continue
        tokens[at], tokens[right], after[at] = pair, b"", after[right]
        if after[at] < len(tokens):
            before[after[at]] = at
        offer(at)
        offer(before[at])
    return [ranks[token] for token in tokens if token]


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of token ids from their 32-bit little-endian bytes."""
    ends = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


class Codec:
    """Encodes and decodes with one vocabulary, remembering what it has seen.

    ``chunks`` and ``pieces`` hold token ids as 32-bit little-endian bytes, which join fast.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "700MB"})
        self.db.register("pairs", pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "token": pa.array([t for _, t in pairs], pa.int32())}))
        self.db.register("tokens", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.hex() for t in self.ranks]}))
        self.db.execute("CREATE TABLE merges AS FROM pairs")
        self.db.execute("CREATE TABLE vocabulary AS FROM tokens")
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        size = np.array([len(p) for p in pieces])
        tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(self.byte[np.frombuffer(b"".join(pieces), np.uint8)]))
        self.db.register("pieces", pa.table({"piece": pa.array(range(len(pieces)), pa.int32()), "tokens": tokens}))
        found = self.db.execute(ENCODE).to_arrow_table()
        lists = found["tokens"].combine_chunks()
        flat, ends = lists.values.to_numpy().astype("<i4").tobytes(), (lists.offsets.to_numpy() * 4).tolist()
        out = [b""] * len(pieces)
        for piece, start, end in zip(found["piece"].to_pylist(), ends, ends[1:]):
            out[piece] = flat[start:end]
        return out

    def learn(self, wanted: set[str]) -> list[str]:
        """Encode the chunks not remembered yet; returns them."""
        new = [c for c in wanted if c not in self.chunks]
        cut = [self.split.findall(c) for c in new]
        unknown = {p for parts in cut for p in parts if p not in self.pieces}
        hard = []
        for piece in unknown:
            rank = self.ranks.get(data := piece.encode())
            if rank is None and len(data) > LONGEST_IN_QUERY:
                self.pieces[piece] = np.array(contract([data[i : i + 1] for i in range(len(data))], self.ranks), "<i4").tobytes()
            elif rank is None:
                hard.append((piece, data))
            else:
                self.pieces[piece] = rank.to_bytes(4, "little")
        for at in range(0, len(hard), PIECES_PER_QUERY):
            some = hard[at : at + PIECES_PER_QUERY]
            self.pieces.update(zip([p for p, _ in some], self._encode_pieces([d for _, d in some])))
        for chunk, parts in zip(new, cut):
            self.chunks[chunk] = b"".join([self.pieces[p] for p in parts])
        return new

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Bytes of each list of ids; an id outside the vocabulary is an error."""
        self.db.register("encoded", pa.table({"row": pa.array(range(len(ids)), pa.int64()), "tokens": ids}))
        if self.db.execute("SELECT count(*) FROM (SELECT unnest(tokens) AS token FROM encoded) ANTI JOIN vocabulary USING (token)").fetchall()[0][0]:
            raise ValueError("ids outside the vocabulary")
        out = [b""] * len(ids)
        for row, data in self.db.execute(DECODE).fetchall():
            out[row] = data
        return out

    def forget(self, most: int = REMEMBERED) -> bool:
        """Drop what is remembered once it is more than ``most`` chunks; tells whether it was."""
        if len(self.chunks) <= most:
            return False
        self.chunks.clear()
        self.pieces.clear()
        return True


@functools.lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> Codec:
    """The codec that a Python worker keeps from one task to the next."""
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: bytes | None = None) -> DataFrame:
    """id, ids: the token ids of every text; null and empty texts have none."""
    content = vocabulary or read_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(content)  # goes with the task, so that later jobs find the worker's memory free
        for batch in row_slices(batches, 200):
            own.forget(REMEMBERED // 3)
            cut = [chunks(text or "") for text in batch.column(1).to_pylist()]
            own.learn({c for parts in cut for c in parts})
            ids = [b"".join([own.chunks[c] for c in parts]) for parts in cut]
            yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(ids)], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, id_col: str = "id", ids_col: str = "ids", vocabulary: bytes | None = None) -> DataFrame:
    """id, bytes: what each list of ids stands for; null lists count as empty."""
    content = vocabulary or read_vocabulary()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(content)
        for batch in row_slices(batches):
            data = own.decode(pa.array([ids or [] for ids in batch.column(1).to_pylist()], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["id", "bytes"])

    return encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids")).mapInArrow(decode, "id long, bytes binary")


def _remember(own: Codec, wanted: set[str], written: dict[str, str], decoded: dict[str, bytes]) -> None:
    """Written ids and decoded bytes of the wanted chunks, each distinct chunk done once."""
    own.learn(wanted)
    new = [c for c in wanted if c not in written]
    ids = [own.chunks[c] for c in new]
    written.update(zip(new, (" ".join(map(str, memoryview(x).cast("i"))) for x in ids)))
    decoded.update(zip(new, own.decode(_id_lists(ids))))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and report both as digests.

    A text's ids are those of its chunks in order, so every distinct chunk of a
    partition is encoded and decoded once and texts are put together from them.
    """
    content = read_vocabulary()
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, written, decoded = codec(content), {}, {}
        for batch in row_slices(batches):
            if own.forget() or len(written) > REMEMBERED:
                written, decoded = {}, {}
            cut = [chunks(text) if text else [] for text in batch.column(1).to_pylist()]
            _remember(own, {c for parts in cut for c in parts if c not in written}, written, decoded)
            ids = [" ".join(map(written.__getitem__, parts[not parts[0] :])) if parts else "" for parts in cut]
            data = [b"".join(map(decoded.__getitem__, parts)) for parts in cut]
            count = pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), count, pa.array([sha(x.encode()) for x in ids]), pa.array([sha(x) for x in data])], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
