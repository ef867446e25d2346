"""What Python tasks keep in memory while they work."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from joinloom.llm.fingerprints import fingerprint_texts
from joinloom.llm.tokens import WordEncoder, piece_blocks, read_vocabulary


def held_between_batches(rows_of) -> int:
    """Most Arrow bytes that are still held, beyond those at the start, when a task asks for its next batch of 2 MB."""
    held = []

    def batches():
        for k in range(4):
            held.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict({"id": list(range(500)), "text": [f"{k} word " * 500] * 500})

    for _ in rows_of(batches()):
        pass
    return max(held) - held[0]


def test_fingerprints_free_a_batch_before_the_next(spark, monkeypatch):
    docs, tasks = spark.createDataFrame([(1, "text")], "id long, text string"), []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    fingerprint_texts(docs, ["text"])
    assert held_between_batches(tasks[0]) < 1_000_000


def test_packing_frees_a_batch_before_the_next():
    vocabulary = read_vocabulary()
    assert held_between_batches(lambda batches: piece_blocks(batches, vocabulary, 1, 2048, 10_000)) < 1_000_000


def test_remembered_words_take_little_room():
    encoder, count = WordEncoder(read_vocabulary()), 50_000
    encoder.encode(["warm up"])
    tracemalloc.start()
    try:
        arrow = pa.total_allocated_bytes()
        encoder.encode([" ".join(f"word{k}" for k in range(count))])
        assert tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow < 80 * count
    finally:
        tracemalloc.stop()
