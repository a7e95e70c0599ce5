"""Packing of tokenised documents into sequences of fixed length, with a certificate.

Documents are dealt into groups of bounded size that are packed side by side by
best-fit decreasing.  For each group, dual feasible functions give a lower bound
on the number of sequences.  A group that meets its bound is certified optimal
and gives up only its emptiest sequence, which the last one of another group may
fill.  The others give up their emptiest sequences with up to a quarter of their
pieces.  What was given up is dealt anew and packed again, for as long as that
saves sequences.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, map_blocks
from tripscope.llm.storage import stored
from tripscope.llm.token_cache import TokenCache

LENGTH = 2048
END = 0
#: Pieces packed together in one group, about.
GROUP_PIECES = 50_000
#: The share of its pieces that a group gives up at most, so that every turn has fewer groups.
GIVEN_SHARE = 0.25

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")

#: How byte-level vocabularies part text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_values() -> dict[str, int]:
    """The printable characters with which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes parts of texts by a tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        import json

        import tiktoken
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        values = _byte_values()
        special = {t["content"] for t in described.get("added_tokens", [])}
        ranks = {bytes(values[c] for c in name): i for name, i in described["model"]["vocab"].items() if name not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encoding.encode_ordinary(p.decode()) for p in parts]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for part in ids for i in part), np.int32, int(lengths.sum())), lengths


def cut(length: int, limit: int) -> list[int]:
    """Lengths of a document's pieces: one, or full ones after a first that holds the rest."""
    return [length] if length <= limit else [(length - 1) % limit + 1] + [limit] * ((length - 1) // limit)


def document_pieces(docs: DataFrame, tokenizer_path: str, limit: int = LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every whole text with an end id; only longer documents are cut."""
    held: list[TokenCache] = []

    def pieces(block: Block) -> dict:
        if not held:
            held.append(TokenCache(ByteEncoder(tokenizer_path)))
        ids, before = held[0].tokens(block)
        end, rows = np.array([END], "<u4"), []
        for doc, a, b in zip(block.column("doc_id").tolist(), before[:-1], before[1:]):
            own, start = np.concatenate([ids[a:b].astype("<u4"), end]), 0
            for k, length in enumerate(cut(len(own), limit)):
                rows.append((doc, k, start, length, zlib.crc32(own[start:start + length])))
                start += length
        return dict(enumerate(zip(*rows)))

    return map_blocks(docs, pieces, PIECES)


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by best-fit decreasing: into the fullest sequence that has room."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_: list[list[int]] = [[] for _ in range(limit + 1)]  # by room left
    rooms, made = 0, 0  # bit r is set while a sequence has room r
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_[room].pop()
            if not open_[room]:
                rooms &= ~(1 << room)
        else:
            at, room, made = made, limit, made + 1
        bins[i], offsets[i] = at, limit - room
        if room > size:
            open_[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


def least_sequences(values: np.ndarray, counts: np.ndarray, limit: int) -> int:
    """A lower bound on the sequences that ``counts`` pieces of lengths ``values`` need.

    Dual feasible functions change lengths so that no sequence can hold more
    than before: one family drops short pieces and counts the long ones they
    could have joined as full, the other rounds to shares of a sequence.
    """
    if not len(values):
        return 0
    best = -(-int((values * counts).sum()) // limit)
    for threshold in range(1, limit // 2 + 1, max(1, limit // 256)):
        seen = np.where(values > limit - threshold, limit, np.where(values >= threshold, values, 0))
        best = max(best, -(-int((seen * counts).sum()) // limit))
    for k in range(1, 25):
        whole = (k + 1) * values % limit == 0
        # In units of 1 / (limit * k), so that all sums are whole numbers.
        seen = np.where(whole, values * k, (k + 1) * values // limit * limit)
        best = max(best, -(-int((seen * counts).sum()) // (limit * k)))
    return best


def given_up(lengths: np.ndarray, bins: np.ndarray, limit: int) -> np.ndarray:
    """True for each piece of a packed group that is to be packed again with those of other groups."""
    fill, pieces = np.bincount(bins, lengths).astype(np.int64), np.bincount(bins)
    emptiest = np.argsort(fill, kind="stable")
    certified = len(fill) <= least_sequences(*np.unique(lengths, return_counts=True), limit)
    given = np.zeros(len(fill), bool)
    given[emptiest] = np.cumsum(pieces[emptiest]) <= (0 if certified else GIVEN_SHARE * len(lengths))
    given[emptiest[0]] = True
    return (given & (fill < limit))[bins]


def _deal(pieces: DataFrame, groups: int, turn: int, limit: int) -> DataFrame:
    """Pack pieces in ``groups`` random groups; ``given`` marks those to exchange with other groups."""
    def pack(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        lengths = own.length.to_numpy()
        bins, offsets = best_fit(lengths, limit)
        return own.drop(columns="dealt").assign(sequence_id=(turn << 48) + (int(own.dealt[0]) << 24) + bins, offset=offsets,
                                                given=given_up(lengths, bins, limit))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
    return (pieces.select(*PIECE_COLUMNS).withColumn("dealt", dealt).groupBy("dealt")
            .applyInPandas(pack, PIECES + ", sequence_id long, offset long, given boolean"))


def pack_pieces(pieces: DataFrame, limit: int = LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``limit`` tokens.

    Every turn writes its table, so none repeats the work of those before it,
    and only counts reach the driver.
    """
    settled = []
    groups, turn = max(1, -(-pieces.count() // GROUP_PIECES)), 0
    packed = stored(_deal(pieces, groups, turn, limit))
    while groups > 1:
        given = packed.where("given")
        left, used = given.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if not left:
            break
        groups, turn = -(-left // GROUP_PIECES), turn + 1
        again = stored(_deal(given, groups, turn, limit))
        if again.where("offset = 0").count() >= used:
            break
        settled.append(packed.where("not given"))
        packed = again
    for part in settled:
        packed = packed.unionByName(part)
    return packed.drop("given")


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = LENGTH) -> DataFrame:
    """One row per piece with its place in a sequence; null and empty texts are a piece of the end id alone."""
    return pack_pieces(stored(document_pieces(docs, tokenizer_path, limit)), limit)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the 50k byte-level vocabulary in TOKENIZER_DIR."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ship_by_value(__name__)
