"""Token records and packing against the tokenizer itself, and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import DOCUMENTS
from trackflow.llm import packing, records
from trackflow.llm.tokens import TextEncoder, text_encoder, unencoded_slices
from trackflow.session import new_work_dir


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_word_wise_encoding_equals_whole_encoding(tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    texts = [text or "" for _, text, _, _ in DOCUMENTS] + [
        "it's I'M don't,, ... x.,", "a\x01b c", "İstanbul ß ΟΔΟΣ ½ ²", "你好,世界. ﬁ", "a b\x1cc",
        "<|endoftext|> a<|startoftext|>b"]
    encoder = TextEncoder(tokenizer, max_words=5)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_tasks_that_encode_nothing_forget_the_encoder(tokenizer):
    text_encoder(tokenizer).encode(["words to remember"])
    batch = pa.RecordBatch.from_pydict({"text": ["one", "two", None, "four"]})
    parts = list(unencoded_slices([batch, batch], text_bytes=8))
    assert text_encoder.cache_info().currsize == 0
    assert [text for part in parts for text in part.column(0).to_pylist()] == 2 * ["one", "two", None, "four"]


def test_records_round_trip(spark, documents, tokenizer):
    path = new_work_dir(spark, "test-records")
    records.write_token_records(documents, path, tokenizer, end_id=2, text_bytes_per_file=200)
    whole, start = Tokenizer.from_file(tokenizer), 0
    index = {}
    for row in records.read_index(spark, path).collect():
        index.setdefault(row["doc_id"], []).append(row)
    assert sum(map(len, index.values())) == len(DOCUMENTS)
    for doc_id, text, _, _ in sorted(DOCUMENTS, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        row = min(index[doc_id], key=lambda row: row["start"])
        index[doc_id].remove(row)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)
    chosen = spark.createDataFrame([(4,), (9,), (99,)], "doc_id bigint")
    found = {row["doc_id"]: bytes(row["ids"])
             for row in records.read_chosen_records(spark, path, chosen).collect()}
    texts = {row[0]: row[1] for row in DOCUMENTS}
    assert found == {i: packed(whole.encode(texts[i], add_special_tokens=False).ids + [2]) for i in (4, 9)}


def test_damaged_record_is_noticed():
    content = bytearray(records.frame(b"12345678abcd") + b"\n")
    assert [body for _, body in records.unframe(bytes(content))] == [b"12345678abcd"]
    for at in (0, 9, 15, 25):
        damaged = content.copy()
        damaged[at] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            list(records.unframe(bytes(damaged)))


def best_fit_decreasing(lengths, capacity):
    """Plain best fit, one piece at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_plain_best_fit(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 20, 64])
    lengths = [draw.randint(1, draw.choice([capacity, capacity // 2])) for _ in range(draw.randint(1, 300))]
    histogram = {length: lengths.count(length) for length in set(lengths)}
    plan, sequences = packing.plan_best_fit(histogram, capacity)
    assert sequences == best_fit_decreasing(lengths, capacity)
    assert sum(last - first + 1 for _, first, last, _, _, _ in plan) == len(lengths)


def test_packed_pieces_fill_sequences_without_gaps(documents, no_documents, tokenizer):
    rows = packing.pack_documents(documents, tokenizer, capacity=64).collect()
    whole, ends = Tokenizer.from_file(tokenizer), {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    expected = []
    for doc_id, text, _, _ in DOCUMENTS:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(str(doc_id), at // 64, at, zlib.crc32(packed(ids[at:at + 64])))
                     for at in range(0, len(ids), 64)]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["ids_crc32"]) for r in rows) == sorted(expected)
    assert packing.pack_documents(no_documents, tokenizer).collect() == []
