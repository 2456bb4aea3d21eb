"""Test that integer lists round-trip through varint encoding."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.kernels import varints

UINT64_VALUES = st.integers(0, 64).flatmap(lambda bits: st.integers(0, (1 << bits) - 1))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(UINT64_VALUES).map(sorted)))
def test_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.uint64)
    lengths = np.array([len(sublist) for sublist in lists], np.int64)
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ):
        packed = pack(values, lengths)
        assert [part.tolist() for part in unpack(packed)] == [
            values.tolist(),
            lengths.tolist(),
        ]
        assert [
            unpack(packed.slice(i, 1))[0].tolist() for i in range(len(lists))
        ] == lists
