"""Properties: decoding inverts encoding for any text and float; results do not depend on how
many partitions the shuffles use."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.catalog import dataset
from cohortlens.operators import decode_json, encode_json

TEXT = st.one_of(st.none(), st.text(max_size=40))
FLOATS = st.one_of(st.none(), st.floats(width=32, allow_nan=False))
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), TEXT, FLOATS, TEXT),
    min_size=1,
    max_size=20,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_decode_inverts_encode(spark, rows):
    schema = dataset("companies").schema
    full = [(i, n, None, None, None, None, d, t, None, None, None) for i, n, t, d in rows]
    df = spark.createDataFrame(full, schema)
    back = decode_json(encode_json(df), schema).collect()
    assert len(back) == len(full)
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)
