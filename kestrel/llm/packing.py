"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most as many lengths as a sequence has tokens. The
planner therefore works on the number of pieces of each length, whatever the corpus size. It first applies
Martello and Toth's dominance reduction: a small set that no other set holding its longest piece can beat
is fixed for good and taken out of the instance. What remains is packed by best fit, longest first. The
plan is a short table of (length, ranks, sequences, offset) that every task applies to its pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.running import running_before
from kestrel.llm.text import read_table, text_or_empty
from kestrel.session import scratch_path

CAPACITY = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_ROWS = 100_000
RANK_BITS = 44


def byte_tokens(path: str) -> dict[bytes, int] | None:
    """The tokens of a byte-level tokenizer file by their bytes, if its merges are ordered like their ids.

    Such a file can be read as a ranking of byte strings. None for tokenizers of another kind.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    kind, model = settings.get("pre_tokenizer") or {}, settings["model"]
    if settings.get("normalizer") or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or not kind.get("use_regex"):
        return None
    # Printable bytes stand for themselves in the file, and the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {token["content"] for token in settings["added_tokens"]}
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    in_order = all(a < b for a, b in zip(merged, merged[1:]))
    return {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()} if in_order else None


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes. Special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        tokens = byte_tokens(path)
        self.fast = tokens and tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=tokens, special_tokens={})

    def ids(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                # Its pattern gives up on hundreds of thousands of blanks in a row.
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, which runs many tasks."""
    return TextEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than a sequence.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit token ids). Each document ends with
    the id ``end``; a null or empty text is that id alone. Of a longer document, all pieces but the first
    are full. ``tokenizer_path`` must be readable on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_encoder(tokenizer_path)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                row, piece, start, ids = [], [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    tokens = tokenizer.ids(text) + last
                    total = len(tokens) // 4
                    at, stop = 0, total % capacity or capacity
                    while at < total:
                        row.append(i)
                        piece.append((at + capacity - 1) // capacity)
                        start.append(at)
                        ids.append(tokens[4 * at : 4 * stop])
                        at, stop = stop, stop + capacity
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(cut, schema)


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take sets that dominate all others with their longest piece out of ``counts``; return (lengths, copies).

    A set of a piece and its longest fitting partner dominates if nothing else fits beside the piece, if
    the two fill the sequence, if only one partner can fit at all, or if at most two can and no two of them
    are longer together than that partner. Removing sets can make others dominate, so passes are repeated.
    """
    fixed: list[tuple[tuple[int, ...], int]] = []
    changed = True
    while changed:
        changed = False
        for longest in sorted(counts, reverse=True):
            while counts.get(longest):
                dominating = _dominating_set(counts, longest, capacity - longest)
                if dominating is None:
                    break
                copies = min(counts[n] // dominating.count(n) for n in set(dominating))
                for n in dominating:
                    counts[n] -= copies
                for n in set(dominating):
                    if not counts[n]:
                        del counts[n]
                fixed.append((dominating, copies))
                changed = True
    return fixed


def _dominating_set(counts: dict[int, int], longest: int, room: int) -> tuple[int, ...] | None:
    left = lambda n: counts.get(n, 0) - (n == longest)
    if left(room) > 0:
        return (longest, room)
    partners = sorted(n for n in counts if n <= room and left(n) > 0)
    if not partners:
        return (longest,)
    smallest = [n for n in partners[:3] for _ in range(min(3, left(n)))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:
        return (longest, partners[-1])
    if len(smallest) > 2 and sum(smallest) <= room:
        return None
    best, low, high = 0, 0, len(partners) - 1
    while low <= high:
        pair = partners[low] + partners[high]
        if pair > room or low == high and left(partners[low]) < 2:
            high -= 1
        else:
            best, low = max(best, pair), low + 1
    return (longest, partners[-1]) if best <= partners[-1] else None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack by best fit, longest first; return (lengths, copies). Equal sequences are filled together."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(room: int, lengths: tuple[int, ...], copies: int) -> None:
        if copies:
            by_room.setdefault(room, []).append((lengths, copies))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                room, lengths, copies = capacity, (), n
            else:
                lengths, copies = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            fit = room // length
            full = min(copies, n // fit)
            put(room - fit * length, lengths + (length,) * fit, full)
            n, copies = n - full * fit, copies - full
            if copies and n < fit and n:
                put(room - n * length, lengths + (length,) * n, 1)
                n, copies = 0, copies - 1
            if lengths:
                put(room, lengths, copies)
    return [group for groups in by_room.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first sequence, offset), sorted."""
    left = {n: c for n, c in counts.items() if c}
    rows, used, sequence = [], dict.fromkeys(left, 0), 0
    for lengths, copies in [*fix_dominating_sets(left, capacity), *best_fit(left, capacity)]:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any other columns).

    Lengths are 1 to ``capacity``. The driver holds the count of each length and the plan, whose sizes
    depend on ``capacity`` alone. ``pieces`` is read more than once and must not change between reads.
    """
    n = pieces.groupBy("length").count().collect()
    plan = plan_sequences({row["length"]: row["count"] for row in n}, capacity)
    starts = (plan[:, 0] << RANK_BITS) | plan[:, 1]

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, (length.to_numpy() << RANK_BITS) | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + rank.to_numpy() - plan[row, 1], "offset": plan[row, 3]})

    chunks = max(1, sum(row["count"] for row in n) // CHUNK_ROWS)
    ranked = running_before(
        pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks))).withColumn("one", F.lit(1)),
        "length", "one", [F.col("doc_id"), F.col("piece")],
    )
    placed = F.pandas_udf(place, "sequence_id long, offset long")("length", "before")
    return ranked.withColumn("placed", placed).select(*pieces.columns, "placed.sequence_id", "placed.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text): doc_id, piece, start, length, ids, sequence_id, offset.

    The ids of a sequence's pieces, joined by offset, are the training sequence. The tokenizer file
    defaults to the byte-level one in the folder TOKENIZER_DIR names. Pieces are saved once in the
    session's checkpoint folder. An empty table gives an empty result.
    """
    return _pack_saved(token_pieces(docs, tokenizer_path or _default_tokenizer(), capacity), capacity)


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _pack_saved(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Save ``pieces``, so that no text is tokenised twice, and pack them."""
    saved = scratch_path(pieces.sparkSession, "token-pieces")
    pieces.write.parquet(saved)
    return pack_pieces(pieces.sparkSession.read.parquet(saved), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents go in sequences of 2048 tokens, with a checksum in place of each piece's ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), _default_tokenizer())
    return _pack_saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
