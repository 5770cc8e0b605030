"""Tests for converting Arrow batches to Python objects."""

import pyarrow as pa
import pytest

from claimtide.llm.batches import python_values

CHAIN_TYPE = pa.struct(
    {"starts": pa.list_(pa.int32()), "words": pa.binary(), "similarity": pa.float64()}
)
ROWS = [
    (2**63 - 1, [([1, 2], b"\x00\xff\x00", 0.8), ([], b"", 1.0)]),
    (None, None),
    None,
    (-3, []),
    (4, [None, ([None, 5], None, None)]),
]


@pytest.mark.parametrize("part", [slice(0, 5), slice(1, 2), slice(3, 5), slice(2, 2)])
def test_python_values_matches_to_pylist(part):
    values = pa.array(
        ROWS, pa.struct({"doc_id": pa.int64(), "chains": pa.list_(CHAIN_TYPE)})
    )[part]
    assert repr(python_values(values)) == repr(values.to_pylist())
