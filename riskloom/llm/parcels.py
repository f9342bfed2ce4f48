"""Shuffle large numbers of small records to integer addresses as compressed packets.

Each record is one column of a 2-D array and holds a few integers, so shuffling one row per record would
be dominated by overhead. A sender can only fill packets for a limited number of addresses (its fan-out).
To reach more, records are routed over multiple hops, as in a butterfly network: each packet targets an
address range, and a relay in that range repartitions it into narrower ranges. This keeps packets full,
and the number of hops grows logarithmically with the data size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.tasks import Batches, map_batches, map_groups

PACKET_SCHEMA = "address long, size long, parcel binary"
RECORDS_PER_BATCH = 2**19
FAN_OUT = 2**12

# Callback that maps (records, current address) to a dict of output columns.
Receiver = Callable[[np.ndarray, int], dict]


def pack(rows: np.ndarray) -> bytes:
    """Serialize a 2-D integer array: downcast to 32 bits if possible, byte-shuffle and compress."""
    width = 8 if (rows >> 32).any() else 4
    byte_planes = (
        np.ascontiguousarray(rows, f"<u{width}")
        .view(np.uint8)
        .reshape(len(rows), -1, width)
    )
    return bytes([len(rows), width]) + zstandard.compress(
        byte_planes.swapaxes(1, 2).tobytes(), 1
    )


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Deserialize an array written by ``pack``."""
    (n_rows, width), payload = packed.as_buffer()[:2], zstandard.decompress(
        packed.as_buffer()[2:]
    )
    byte_planes = np.frombuffer(payload, np.uint8).reshape(n_rows, width, -1)
    return (
        np.stack(list(byte_planes.swapaxes(0, 1)), axis=-1)
        .view(f"<u{width}")[..., 0]
        .astype(np.int64)
    )


def _unpack_groups(
    receiver: Receiver, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    for start, end in pairwise(offsets):
        yield receiver(
            np.hstack(list(map(unpack, batch["parcel"][start:end]))),
            batch["address"][start].as_py(),
        )


def receive_grouped(packets: DataFrame, receiver: Receiver, schema: str) -> DataFrame:
    """Call ``receiver`` once per address with all of its records. The caller must bound the group size."""
    return map_groups(packets, "address", partial(_unpack_groups, receiver), schema)


def receive_in_batches(
    packets: DataFrame, receiver: Receiver, schema: str
) -> DataFrame:
    """Call ``receiver`` on each address's records in batches, so Spark can split skewed partitions."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            offsets = find_run_offsets(
                batch["address"].to_numpy(),
                np.cumsum(batch["size"]) // RECORDS_PER_BATCH,
            )
            yield from _unpack_groups(receiver, batch, offsets)

    return map_batches(
        packets.hint("rebalance", "address").sortWithinPartitions("address"),
        process_partition,
        schema,
    )


@dataclass(frozen=True)
class Route:
    """Multi-hop routing plan. ``address_of`` maps each record to an address below ``n_addresses``."""

    address_of: Callable[[np.ndarray], np.ndarray]
    n_addresses: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @cached_property
    def spans(self) -> list[int]:
        """Size of the address range a packet targets at each hop, using the fewest hops possible."""
        n_hops = next(n for n in count(1) if self.fan_out**n >= self.n_addresses)
        radix = next(n for n in count(1) if n**n_hops >= self.n_addresses)
        return [radix**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def send(self, records: np.ndarray, sender: int, hop: int = 0) -> dict:
        """Pack records into ``PACKET_SCHEMA`` columns for one hop.

        Sender IDs select the relays, so they should be evenly distributed. Routing depends only on
        the record and its sender, so it is deterministic across task retries.
        """
        span = self.spans[hop]
        range_ids = self.address_of(records) // span
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))),
            kind="stable",
        )
        offsets, records = find_run_offsets(range_ids[order]), records.take(
            order, axis=1
        )
        packets = [pack(records[:, start:end]) for start, end in pairwise(offsets)]
        return {
            "address": range_ids[order[offsets[:-1]]] * span + sender % span,
            "size": np.diff(offsets),
            "parcel": packets,
        }

    def relay(self, packets: DataFrame) -> DataFrame:
        """Run the remaining hops, so that each packet holds only records destined for its own address."""
        for hop in range(1, len(self.spans)):
            packets = receive_in_batches(
                packets, partial(self.send, hop=hop), PACKET_SCHEMA
            )
        return packets
