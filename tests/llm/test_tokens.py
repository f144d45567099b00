import base64
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm.bytebpe import decode_documents, encode_documents
from logsieve.llm.packing import pack_documents, plan_packing
from logsieve.llm.tokenfiles import read_token_files, write_token_files

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def whole(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_byte_bpe_equals_the_reference_encoder_and_decodes(odd_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = odd_documents.select("text", F.monotonically_increasing_id().alias("doc_id"))
    by_id = {r.doc_id: r.text or "" for r in texts.collect()}
    rows = decode_documents(encode_documents(texts, path), path).collect()
    assert len(rows) == len(by_id)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(by_id[row.doc_id])
        assert bytes(row.decoded) == by_id[row.doc_id].encode()


def test_token_files_hold_all_documents_in_order(odd_documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    manifest = write_token_files(odd_documents, f"file://{tmp_path}/tokens", path)
    rows = read_token_files(manifest, f"file://{tmp_path}/tokens").orderBy("start").collect()
    encode = whole(path)
    expected = sorted((r.doc_id or -1, [*encode(r.text), 0]) for r in odd_documents.collect())
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == expected
    assert [r.doc_id or -1 for r in rows] == [i for i, _ in expected]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_each_token_file_is_read_by_its_own_task(odd_documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    manifest = write_token_files(odd_documents, str(tmp_path / "tokens"), path)
    rows = read_token_files(manifest, str(tmp_path / "tokens")).select(F.spark_partition_id().alias("task"), "doc_id")
    assert rows.select("task").distinct().count() == manifest.count()


def test_packing_uses_every_token_once(odd_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = pack_documents(odd_documents, path, limit=64, with_ids=True).collect()
    encode, end = whole(path), 1
    texts = {r.doc_id: [*encode(r.text), end] for r in odd_documents.collect()}
    sequences = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == texts[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.start == 64 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= 64
    total = sum(r.length for r in rows)
    assert total == sum(len(texts[r.doc_id]) for r in odd_documents.collect())
    assert len(sequences) <= -(-total // 64) + 1


def test_packing_plan_fills_sequences():
    counts = np.bincount(np.minimum(512, np.random.default_rng(1).lognormal(4, 1, 5000).astype(int) + 1), minlength=513)
    plan = plan_packing(counts)
    used = np.zeros(513, int)
    for copies, lengths in plan:
        assert sum(lengths) <= 512
        np.add.at(used, list(lengths), copies)
    assert (used == counts).all()
    assert sum(copies for copies, _ in plan) <= 1.01 * (counts * np.arange(513)).sum() / 512 + 1


def test_empty_tables(odd_documents, tokenizers_dir, tmp_path):
    none = odd_documents.where("false")
    assert pack_documents(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
    manifest = write_token_files(none, f"file://{tmp_path}/none", os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    assert read_token_files(manifest, f"file://{tmp_path}/none").count() == 0
