from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.parcels import Route, pack, unpack


def by_first_row(records: np.ndarray) -> np.ndarray:
    return records[0]


def unpack_by_address(blocks: dict) -> dict[int, np.ndarray]:
    return {
        int(address): unpack(pa.scalar(payload))
        for address, payload in zip(blocks["address"], blocks["parcel"])
    }


@pytest.mark.parametrize(
    "rows", [[[0, 2**32 - 1], [7, 8]], [[-(2**63), -1, 2**63 - 1]], [[2**32]]]
)
def test_pack_unpack_round_trip_preserves_integers(rows):
    assert unpack(pa.scalar(pack(np.array(rows)))).tolist() == rows


@pytest.mark.parametrize(
    "n_addresses, spans",
    [(1, [1]), (10, [1]), (11, [4, 1]), (100, [10, 1]), (101, [25, 5, 1])],
)
def test_route_uses_minimum_hops_for_fan_out(n_addresses, spans):
    assert Route(by_first_row, n_addresses, fan_out=10).spans == spans


def test_route_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        Route(by_first_row, 5, fan_out=1)


def test_route_delivers_all_records_without_small_blocks_or_skew():
    n_addresses, records_per_sender = 216, 600
    route = Route(by_first_row, n_addresses, fan_out=6)
    record_ids = np.arange(n_addresses * records_per_sender)
    records = np.stack(
        [
            np.random.default_rng(4).integers(n_addresses, size=len(record_ids)),
            record_ids,
        ]
    )
    partitions = dict(enumerate(np.hsplit(records, n_addresses)))
    for hop in range(len(route.spans)):
        received = defaultdict(list)
        for sender, partition in partitions.items():
            for address, block in unpack_by_address(
                route.send(partition, sender, hop)
            ).items():
                assert block.shape[1] > records_per_sender / route.fan_out / 2
                received[address].append(block)
        partitions = {
            address: np.hstack(blocks) for address, blocks in received.items()
        }
        assert (
            max(partition.shape[1] for partition in partitions.values())
            < 1.5 * records_per_sender
        )
    assert all(
        (partition[0] == address).all() for address, partition in partitions.items()
    )
    assert np.array_equal(np.sort(np.hstack(list(partitions.values()))[1]), record_ids)


def test_routing_is_independent_of_other_records_in_batch():
    route = Route(by_first_row, 100, fan_out=10)
    records = np.arange(100)[None]
    for address, block in unpack_by_address(route.send(records, sender=37)).items():
        assert all(
            unpack_by_address(route.send(record[:, None], sender=37)).keys()
            == {address}
            for record in block.T
        )
