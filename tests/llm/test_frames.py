"""Tests for worker memory cleanup in the Arrow UDFs used by the text operators."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc

from callsheet.llm.frames import make_arrow_udf


def test_arrow_udf_releases_unused_memory_after_each_batch(spark, monkeypatch):
    length_udf = make_arrow_udf(spark, pc.utf8_length, "int")
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for n_batches in (1, 2):
        assert length_udf.func(pa.array(["ab", "", None])).to_pylist() == [2, 0, None]
        assert pool.release_unused.call_count == n_batches
