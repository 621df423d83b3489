"""Tests that texts are passed to Python intact, in size-limited Arrow batches and slices."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ourives.llm.corpus import limit_arrow_batch_size
from ourives.llm.text import SLICE_BYTES, apply_text_udf, slice_batches

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aé", max_size=30)))
def test_slices_preserve_texts_and_exceed_limit_by_at_most_one_text(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [part["text"].to_pylist() for part in slice_batches([batch], 16)]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(part and len("".join(part[:-1]).encode()) < 16 for part in slices)


def test_arrow_batch_size_is_limited_to_about_one_slice(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    docs = session.range(0, 40, 1, 1).selectExpr(
        f"repeat('a', {SLICE_BYTES // 4}) || id AS text"
    )
    batch_size_col = apply_text_udf(
        lambda texts: pa.repeat(len(texts), len(texts)), pa.int64(), 2**30
    )
    sizes = [size for (size,) in docs.select(batch_size_col).collect()]
    assert len(sizes) == 40 and max(sizes) <= 5


def test_existing_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_LIMIT, "9m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_LIMIT) == "9m"
