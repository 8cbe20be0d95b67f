from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from indicator_mart.llm.words import (
    SLICE_BYTES,
    code_point_spans,
    iter_text_slices,
    split_words,
)
from tests.llm.corpus import reference_tokenize


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB É😀\t\n\x0b\x1c\xa0\0.", max_size=12), max_size=5)
)
def test_tokens_and_spans_match_reference_tokenizer(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    expected = [reference_tokenize(text) for text in texts]
    assert [actual[start:stop] for start, stop in pairwise(words.offsets)] == expected
    indices = np.arange(len(actual))
    for text, spans, expected_words in zip(
        texts, code_point_spans(words, indices, indices).to_pylist(), expected
    ):
        assert [reference_tokenize(text[s["start"] : s["end"]]) for s in spans] == [
            [w] for w in expected_words
        ]


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", None, "b" * 3 * SLICE_BYTES, "c", "d"])
    assert list(iter_text_slices(texts)) == [slice(0, 3), slice(3, 5)]
