"""Joins with few keys give what ordinary joins give, also when hashes collide."""
import pytest

from marketmart.llm import joins


@pytest.mark.parametrize("bits", [1 << 26, 8])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_an_ordinary_join(spark, monkeypatch, bits, how):
    monkeypatch.setattr(joins, "BITS", bits)
    rows = spark.createDataFrame([(i % 500, str(i)) for i in range(1000)] + [(None, "x")], "k long, t string")
    few = spark.createDataFrame([(i * 37, i) for i in range(40)] + [(None, 5)], "k long, v int")
    key = lambda r: tuple(map(str, r))
    found, expected = joins.sparse_join(rows, few, "k", how), rows.join(few, "k", how)
    assert found.columns == expected.columns
    assert sorted(found.collect(), key=key) == sorted(expected.collect(), key=key)
    empty = joins.sparse_join(rows, few.limit(0), "k", how)
    assert empty.count() == (0 if how in ("inner", "left_semi") else 1001)
