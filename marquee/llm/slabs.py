"""Arrow batches of texts in stretches whose size does not depend on how long texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 24


def slabs(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batches, about ``size`` bytes of ``text`` at a time. A
    longer text comes in one piece."""
    for batch in batches:
        if batch.num_rows:
            lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            firsts = np.unique(np.cumsum(lengths, dtype=np.int64) // size, return_index=True)[1]
            for first, end in zip(firsts, [*firsts[1:], batch.num_rows]):
                yield batch.slice(first, end - first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and where each text starts and the
    last one ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
