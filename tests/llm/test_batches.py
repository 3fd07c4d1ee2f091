import numpy as np
import pyarrow as pa
import pytest

from yearbook.llm.batches import split_words


@pytest.mark.parametrize("behind", [b"a", b"\xff", b"\xc3"])
@pytest.mark.parametrize(
    "text", ["one two\n", "one two \t", " \t\n", "", "one\N{NO-BREAK SPACE}"]
)
def test_split_words_ignores_bytes_past_last_offset(text, behind):
    offsets = np.array([0, len(text.encode())], np.int32)
    texts = pa.StringArray.from_buffers(
        1, pa.py_buffer(offsets), pa.py_buffer(text.encode() + behind)
    )
    words = split_words(texts)
    assert words.vocabulary.take(words.codes).to_pylist() == text.split()
