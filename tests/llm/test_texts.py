"""Arrow slices stay within their size."""

import pyarrow as pa

from paylens.llm.texts import bounded


def test_slices_stay_bounded_after_a_null_text():
    batch = pa.record_batch({"text": ["a" * 5, None, "b" * 5, "c" * 5, "d" * 20]})
    assert [part.num_rows for part in bounded([batch], "text", 6)] == [2, 1, 1, 1]
