"""SentencePiece encoding and decoding with vectorised merge rounds.

The words of many texts lie in one flat array of symbols.  In each round every
word finds its best-ranked pair, the leftmost among equals, all words merge
theirs at once, and the array is compacted, until no word has a pair left.
The result is what the sentencepiece library gives for a byte-pair model with
identity normalisation, a dummy space in front and byte fallback.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, map_blocks
from tripscope.llm.token_cache import TokenCache, gather

#: The mark that stands for a space in pieces.
SPACE = "▁"
_NO_PAIR = np.iinfo(np.int64).max


class PieceModel:
    """The vocabulary of a byte-pair model file, as arrays that merge rounds look up."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_file=path)
        n = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(n)]
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) for i in range(n)]
        byte = [processor.is_byte(i) for i in range(n)]
        self.end = processor.eos_id()
        self.byte_ids = np.zeros(256, np.int64)
        self.spelled: list[bytes] = []
        for i, name in enumerate(names):
            if byte[i]:
                self.byte_ids[int(name[3:5], 16)] = i
            self.spelled.append(b"" if special[i] else bytes([int(name[3:5], 16)]) if byte[i] else name.replace(SPACE, " ").encode())
        usable = {name: i for i, name in enumerate(names) if not special[i] and not byte[i]}
        # Characters without a piece of their own can still be halves of longer pieces.
        self.symbols = dict(usable)
        for name in usable:
            for c in name:
                self.symbols.setdefault(c, len(names) + len(self.symbols) - len(usable))
        self.n_pieces = n
        scores = np.array([processor.get_score(i) for i in range(n)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        pairs = [(self.symbols[name[:k]] << 20 | self.symbols[name[k:]], i) for name, i in usable.items()
                 for k in range(1, len(name)) if name[:k] in self.symbols and name[k:] in self.symbols]
        table = np.array(sorted(pairs), np.int64).reshape(len(pairs), 2)
        self.pairs, self.merged = table[:, 0], table[:, 1]
        self.ranks = ranks[self.merged].astype(np.int64)
        self.slots, self.bits = _slots(self.pairs)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table, or -1."""
        key = left << 20 | right
        at = _slot(key, self.bits)
        found = np.full(len(key), -1, np.int64)
        open_ = np.arange(len(key))
        while len(open_):
            row = self.slots[at[open_]]
            hit = (row >= 0) & (self.pairs[row] == key[open_])
            found[open_[hit]] = row[hit]
            open_ = open_[(row >= 0) & ~hit]
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
        return found


def _slot(key: np.ndarray, bits: int) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _slots(pairs: np.ndarray) -> tuple[np.ndarray, int]:
    """An open-addressing table from pairs to their rows, at most an eighth full."""
    bits = max(4, int(len(pairs) * 8).bit_length())
    slots = np.full(1 << bits, -1, np.int64)
    for row, at in enumerate(_slot(pairs, bits).tolist()):
        while slots[at] >= 0:
            at = (at + 1) & ((1 << bits) - 1)
        slots[at] = row
    return slots, bits


def merge_rounds(model: PieceModel, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of all words; ``word`` is the number of the word of each symbol, ascending."""
    done_symbols, done_words = [], []
    while len(symbols):
        row = np.full(len(symbols), -1, np.int64)
        inside = np.flatnonzero(word[:-1] == word[1:])
        row[inside] = model.find(symbols[inside], symbols[inside + 1])
        key = np.where(row >= 0, model.ranks[row] << 32 | np.arange(len(symbols)), _NO_PAIR)
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.minimum.reduceat(key, starts)
        active = np.repeat(best != _NO_PAIR, np.diff(np.append(starts, len(symbols))))
        done_symbols.append(symbols[~active])
        done_words.append(word[~active])
        at = best[best != _NO_PAIR] & 0xFFFFFFFF
        symbols = symbols.copy()
        symbols[at] = model.merged[row[at]]
        active[at + 1] = False
        symbols, word = symbols[active], word[active]
    symbols, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def encode_words(model: PieceModel, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after another, and the number of ids of each; characters without a piece become bytes."""
    texts = [w.decode().replace(" ", SPACE) for w in words]
    fallback: list[str] = []
    unknown: dict[str, int] = {}
    base = 1 << 19  # above all symbols of the model
    symbols = np.fromiter((model.symbols[c] if c in model.symbols else base + unknown.setdefault(c, len(unknown))
                           for t in texts for c in t), np.int64)
    symbols, word = merge_rounds(model, symbols, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    strange = np.flatnonzero(symbols >= model.n_pieces)
    if len(strange):
        fallback = list(unknown)
        single = {i: c for c, i in model.symbols.items() if i >= model.n_pieces}
        spelled = [(fallback[s - base] if s >= base else single[s]).encode() for s in symbols[strange].tolist()]
        lengths = np.ones(len(symbols), np.int64)
        lengths[strange] = [len(b) for b in spelled]
        starts = np.cumsum(lengths) - lengths
        wide, word = np.repeat(symbols, lengths), np.repeat(word, lengths)
        wide[gather(np.arange(len(wide)), starts[strange], lengths[strange])] = model.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        symbols = wide
    return symbols, np.bincount(word, minlength=len(words))


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """The text of a sequence of ids: spaces for marks, bytes joined, the dummy space and special ids dropped.

    Bytes that form no character each become U+FFFD.
    """
    raw = b"".join([model.spelled[i] for i in ids])
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        text = ""
        while raw:
            try:
                text, raw = text + raw.decode(), b""
            except UnicodeDecodeError as broken:
                text += raw[:broken.start].decode() + "�"
                raw = raw[broken.start + 1:]
    return text[1:] if text.startswith(" ") else text


class Encoder:
    """Encodes blocks of documents; made anew in each task."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        self.cache = TokenCache(lambda words: encode_words(self.model, words))

    def tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids without the end id.  The mark for spaces counts as a space where a text has it itself."""
        data, offsets = block.data, block.offsets
        mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else []
        if len(mark):
            keep = np.ones(len(data), bool)
            keep[mark + 1] = keep[mark + 2] = False
            data = data.copy()
            data[mark] = 32
            offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
            data = data[keep]
        filled = np.flatnonzero(np.diff(offsets) > 0)
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        return self.cache.tokens(Block(block.rows, data, offsets))


def _with_encoder(path: str, make):
    """A block function that builds its encoder when the task's first block comes."""
    held: list[Encoder] = []

    def function(block: Block) -> dict:
        if not held:
            held.append(Encoder(path))
        encoder = held[0]
        ids, before = encoder.tokens(block)
        return {"doc_id": block.column("doc_id")} | make(encoder.model, [ids[a:b].tolist() + [encoder.model.end]
                                                                        for a, b in zip(before[:-1], before[1:])])
    return function


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text with an end id; null and empty texts have the end id alone."""
    return map_blocks(docs, _with_encoder(model_path, lambda model, texts: {"ids": texts}), "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``."""
    def task(batches):
        import pyarrow as pa
        model = PieceModel(model_path)
        for batch in batches:
            texts = [decode_ids(model, ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return tokens.select("doc_id", "ids").mapInArrow(task, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number and digest of each text's ids, and digest of the text decoded from them."""
    def digests(model: PieceModel, texts: list[list[int]]) -> dict:
        names = [str(i) for i in range(model.n_pieces)]
        return {"n_tokens": [len(t) for t in texts],
                "ids_sha256": [hashlib.sha256(" ".join([names[i] for i in t]).encode()).hexdigest() for t in texts],
                "decoded_sha256": [hashlib.sha256(decode_ids(model, t).encode()).hexdigest() for t in texts]}
    return map_blocks(docs, _with_encoder(model_path, digests), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model in TOKENIZER_DIR."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ship_by_value(__name__)
