import pyarrow as pa

from almanac.llm.batches import cut


def test_slices_are_bounded_and_whole():
    texts = ["a" * 4, None, "", "b" * 50, "c" * 6, "d" * 5, "é" * 5, *["e"] * 7]
    batches = [pa.RecordBatch.from_arrays([pa.array(t, pa.string())], ["text"]) for t in (texts, [], [None], texts)]
    found = [b.column(0).to_pylist() for b in cut(batches, 0, rows=4, size=10)]
    assert sum(found, []) == [*texts, None, *texts]
    assert all(found) and max(map(len, found)) == 4
    assert all(len(f) == 1 or len("".join(t or "" for t in f).encode()) <= 10 for f in found)
