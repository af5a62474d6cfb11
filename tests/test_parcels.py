import numpy as np
import pytest

from linkscope.operators.graph.pair_arrays import argsort_by_keys
from linkscope.operators.graph.parcels import hash_partition, decode_blocks
from tests.support import HIGHEST_ID, LOWEST_ID


def columns(count):
    rng = np.random.default_rng(count)
    return rng.choice(
        [LOWEST_ID, HIGHEST_ID, -1, 0, 1, *rng.integers(LOWEST_ID, HIGHEST_ID, 50)],
        (3, count),
    )


@pytest.mark.parametrize("count", [0, 1, 255, 256, 5000])
def test_argsort_by_keys_matches_lexsort_over_full_int64_range(count):
    for keys in (columns(count), columns(count) % 7, np.zeros((2, count), np.int64)):
        assert argsort_by_keys(*keys).tolist() == np.lexsort(keys[::-1]).tolist()


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_hash_partition_preserves_rows_and_colocates_equal_keys(count):
    data = columns(count)
    partitions = [
        decode_blocks([block], 3) for _, block in hash_partition(data, data[:1], 7)
    ]
    assert sorted(
        row for partition in partitions for row in partition.T.tolist()
    ) == sorted(data.T.tolist())
    assert sum(len(set(partition[0])) for partition in partitions) == len(set(data[0]))
