"""Tests for prefix-based BPE encoding, using tiktoken as a reference and exact round trips."""

import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from framelake.llm import jobs
from framelake.llm.bpe import encode_texts
from framelake.llm.prefix_bpe import PrefixEncoder, prefix_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import explain_plan, collect_sorted_rows, read_table_rows, table

FRAGMENTS = [
    *"aeslrtv'  \n\t.=-01é海😀 \x1c",
    "the",
    " ing",
    "'ll",
    "\r\n",
    "ÃÂ",
    "\ua7ce",
]


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)
    | st.text(st.characters(codec="utf-8"))
)
@settings(deadline=None, max_examples=400)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, merge_encode, text):
    assert encode_texts(tokenizer.rank_file, pa.array([text])).to_pylist() == [
        merge_encode(text)
    ]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    tokenizer, merge_encode
):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a letter or digit, 's is one token. After a symbol, the apostrophe joins the symbol.
    texts = [f"{character}'s" for character in characters]
    actual = encode_texts(tokenizer.rank_file, pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != merge_encode(text)] == []


def test_single_table_encodes_every_prefix(tokenizer, merge_encode):
    encoder = prefix_encoder(tokenizer.rank_file)
    word = "aaaaaaaunbelievablenessssthethethe"
    full_table = encoder.table(word.encode())
    for end in range(len(word) + 1):
        assert encoder.walk_back(full_table[:end]) == merge_encode(word[:end])
        assert encoder.table(word.encode(), full_table[:end]) == full_table


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        PrefixEncoder(b"YQ== 0\n")


def test_edge_case_rows_round_trip(spark, tokenizer, merge_encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    encoded = make_documents(spark, rows).withColumn("ids", tokenizer.encode("text"))
    actual = encoded.select("text", "ids", tokenizer.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (merge_encode(text), (text or "").encode())
    assert make_documents(spark, []).select(tokenizer.encode("text")).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    ids = [[64], [], None, [64, None], [-1], [10**6]]
    df = table(spark, "n int, ids array<int>", enumerate(ids))
    decoded = collect_sorted_rows(df.select("n", tokenizer.decode("ids")))
    assert [content for _, content in decoded] == [b"a", b"", None, None, None, None]


def test_edits_and_appends_match_full_reencoding(spark, tokenizer, merge_encode):
    rng = random.Random(0)

    def make_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    spans = (sorted(rng.choices(range(45), k=2)) for _ in range(1500))
    edits = [(make_text(40), *span, make_text(3), make_text(3)) for span in spans]
    df = table(
        spark, "text string, start int, end int, insert string, more string", edits
    )
    edited = tokenizer.edit(tokenizer.editable("text"), "start", "end", "insert")
    df = df.withColumn("changed", tokenizer.append(edited, "more"))
    reencoded = tokenizer.editable("changed.text").alias("fresh")
    for row in df.select(
        "*", reencoded, tokenizer.ids("changed").alias("ids")
    ).collect():
        expected = row.text[: row.start] + row.insert + row.text[row.end :] + row.more
        assert (row.changed.text, row.ids) == (expected, merge_encode(expected))
        assert row.changed == row.fresh


def test_sample_corpus_digests_match_tiktoken(spark, small_corpus, merge_encode):
    def compute_digests(row):
        ids = merge_encode(row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        )

    actual = jobs.token_round_trip(spark, small_corpus)
    assert "Exchange" not in explain_plan(actual)
    assert collect_sorted_rows(actual) == sorted(
        map(compute_digests, read_table_rows(small_corpus, "documents"))
    )
