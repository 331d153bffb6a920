"""Memory of the word functions, on invented texts."""

import tracemalloc

import pyarrow as pa

from offerrank.llm.repeated_passages import _paths


def test_memory_of_a_task_does_not_follow_the_size_of_its_batches():
    texts = [" ".join(f"w{i * 7 % (j + 900)}" for i in range(500)) for j in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000), pa.int64()), pa.array(texts)], names=["doc", "text"])
    assert batch.nbytes > 4_000_000
    tracemalloc.start()
    rows = sum(out.num_rows for out in _paths(13)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 0 and peak < 24_000_000
