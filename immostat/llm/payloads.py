"""Compressed columns as single binary values, which shuffles and tables hold in far less space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(**columns: pa.Array) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(payload: bytes) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(payload)))


def packed_numbers(*arrays: np.ndarray) -> bytes:
    """Arrays of non-negative numbers under 2**32. First all lowest bytes, then all second ones, and so on."""
    planes = [x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for x in arrays]
    return packed(planes=pa.array(planes, pa.binary()))


def unpacked_numbers(payload: bytes) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1).astype(np.int64) for x in unpacked(payload)["planes"]]
