"""Piece encoding and packing against the tokenizer libraries."""

import os
import zlib

import numpy as np

from tripscope.llm import packing, pieces

ODD = ["", None, "  a  b ", "a\tb\n c", "ａｂ ﬁ é", "▁x ab▁▁ c▁", "x y　z q", "\x00a", "</s> <0x41>", "😀 漢字 か", "x" * 3000, "“q” — y…  z", "don't  stop \n"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_match_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    tokens = pieces.encode_documents(frame(spark, ODD), path)
    ids = {r.doc_id: r.ids for r in tokens.collect()}
    texts = {r.doc_id: r.text for r in pieces.decode_documents(tokens, path).collect()}
    for i, text in enumerate(ODD):
        assert ids[i] == library.encode(text or "", add_eos=True)
        assert texts[i] == library.decode(ids[i])
    assert pieces.decode_ids(pieces.PieceModel(path), [3 + 0xC3]) == library.decode([3 + 0xC3])


def test_packing(spark, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    texts = ODD + ["word " * k for k in range(1, 60)]
    rows = packing.pack_documents(frame(spark, texts), path, limit=64).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (len(own) == 1 or (own.length[1:] == 64).all())
        assert [zlib.crc32(ids[s:s + n]) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 64 and own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 3
    assert packing.pack_documents(frame(spark, texts).limit(0), path).count() == 0


def test_lower_bound_holds():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 100, rng.integers(1, 40))
        bins, _ = packing.best_fit(lengths, 100)
        assert packing.least_sequences(*np.unique(lengths, return_counts=True), 100) <= bins.max() + 1
    assert packing.least_sequences(np.array([51]), np.array([10]), 100) == 10


def test_groups_stay_small_when_no_sequence_fills(spark, monkeypatch):
    # Two of these pieces fit into a sequence and three don't, so that none is ever full.
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    pieces = spark.range(3001).selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "700 + pmod(xxhash64(id), 300) AS length", "0L AS ids_crc32")
    rows = packing.pack_pieces(pieces).toPandas()
    assert sorted(rows.doc_id) == list(range(3001))
    assert (rows.sequence_id // 2 ** 24).value_counts().max() < 170
    assert rows.groupby("sequence_id").length.sum().max() <= packing.LENGTH
    assert 1501 <= rows.sequence_id.nunique() <= 1504
