"""Tests that word hashes map one-to-one to the words from the reference tokenizer."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from framelake.llm.batches import split_batches
from framelake.llm.words import tokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_tokenize


@given(st.lists(st.none() | st.text("aAb\0é \n\t", max_size=60), max_size=8))
@example(
    [
        *EDGE_CASE_TEXTS,
        *("a" * n + suffix for n in range(40) for suffix in ("", "\0", "b")),
    ]
)
@settings(deadline=None)
def test_hashes_map_one_to_one_to_words(texts):
    actual = tokenize(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [reference_tokenize(text) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    words = [word for tokens in expected for word in tokens]
    hashes = actual.hashes.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_split_batches_preserves_rows_and_only_single_row_batches_exceed_limit():
    texts = pa.array(["x" * size for size in (10, 5000, 10, 400, 400, 400, 1)])
    batches = list(split_batches([texts, texts[:0]], 1000))
    assert pa.concat_arrays(batches).equals(texts)
    assert all(len(batch) == 1 or batch.nbytes <= 1000 for batch in batches)
