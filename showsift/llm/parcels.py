"""Batching of small records into messages to reduce shuffle overhead.

A hash takes only a few bytes, while Spark's per-row overhead is several times that. Each task therefore
serializes all records for one address into a single message row, which ``groupBy("address")`` then routes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from showsift.llm.arrays import from_binary, concat_ranges, run_offsets, to_binary

MESSAGE_SCHEMA = "address bigint, sender bigint, records binary"


def pack_messages(
    records: np.ndarray, addresses: np.ndarray, sender: int = 0
) -> pa.Table:
    """Serialize ``records`` into one message per distinct address, preserving their order within each message."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    records = records.take(order)
    offsets = run_offsets(addresses)
    payload = np.empty_like(records)
    for byte, indices in enumerate(_byte_shuffle_indices(offsets, records.itemsize)):
        payload.view(np.uint8)[indices] = records.view(np.uint8)[
            byte :: records.itemsize
        ]
    return pa.table(
        {
            "address": addresses[offsets[:-1]].astype(np.int64),
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "records": to_binary(payload, offsets),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return their records along with each record's sender."""
    if not messages.num_rows:
        return np.empty(0, dtype), np.empty(0, np.int64)
    payload, offsets = from_binary(messages["records"].combine_chunks(), dtype)
    records = np.empty_like(payload)
    for byte, indices in enumerate(_byte_shuffle_indices(offsets, dtype.itemsize)):
        records.view(np.uint8)[byte :: dtype.itemsize] = payload.view(np.uint8)[indices]
    return records, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))


def _byte_shuffle_indices(offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield indices that group each message's bytes by position in the record, which compresses far better."""
    sizes = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * width, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(width):
        yield indices
        indices += strides
