"""Tests that shards contain every token exactly once, in an order determined only by the key."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest

from framelake.llm import jobs
from framelake.llm.feistel import Permutation
from framelake.llm.shards import ShardLayout, read_shards, iter_sequences, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import collect_sorted_rows, read_table_rows

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.slots(indices)) == list(indices)
    assert (permutation.numbers(permutation.slots(indices)) == indices).all()


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    indices = np.arange(5000)
    orderings = [Permutation(5000, key).slots(indices) for key in ("a", "b")]
    assert np.abs(np.corrcoef([indices, *orderings]) - np.eye(3)).max() < 0.06
    large_permutation = Permutation(2**62 + 5, "a")
    assert (
        large_permutation.numbers(large_permutation.slots(indices)) == indices
    ).all()
    with pytest.raises(ValueError, match="covers only"):
        large_permutation.slots([-1])


def test_shards_contain_full_token_stream_regardless_of_partitioning(
    spark, tokenizer, merge_encode, tmp_path
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(" ".join(prose(rng, n)) for n in range(60))]
    rows = [
        (None, "no id"),
        *enumerate(texts, start=-2),
        (100, "twice"),
        (100, "twice"),
    ]
    token_stream = [
        token for _, text in rows for token in [*merge_encode(text), EOS_TOKEN_ID]
    ]
    layout = ShardLayout(sequence_tokens=37, shard_sequences=50)
    run = write_shards(
        make_documents(spark, rows), tokenizer, tmp_path / "100% a", layout, n_waves=3
    )

    columns = "sequence_no", "slot", "shard", "byte_offset", "n_tokens", "ids"
    actual = collect_sorted_rows(read_shards(run), *columns)
    assert (
        sorted(row[1] for row in actual)
        == [row[0] for row in actual]
        != [row[1] for row in actual]
    )
    written_tokens = np.frombuffer(b"".join(row[5] for row in actual), "<u2").tolist()
    assert written_tokens == token_stream + [EOS_TOKEN_ID] * (-len(token_stream) % 37)
    assert sum(row[4] for row in actual) == len(token_stream)
    for (_, text), (start, n) in zip(
        rows, collect_sorted_rows(run.read("documents"), "start", "n_tokens")
    ):
        assert token_stream[start : start + n] == [*merge_encode(text), EOS_TOKEN_ID]

    shard_bytes = [
        file.read_bytes() for file in sorted(Path(run.path("shards")).iterdir())
    ]
    assert {len(content) for content in shard_bytes[:-1]} == {50 * 37 * 2}
    assert all(
        shard_bytes[shard][offset : offset + 74] == ids
        for _, _, shard, offset, _, ids in actual
    )
    resumed = b"".join(
        sequence.tobytes() for sequence in iter_sequences(run.folder, 73)
    )
    assert resumed == b"".join(shard_bytes)[73 * 74 :]
    assert read_shards(run, 73).count() == len(actual) - 73

    reordered_df = make_documents(spark, rows[::-1]).coalesce(1)
    second_run = write_shards(reordered_df, tokenizer, None, layout, n_waves=1)
    digests = [
        (n, hashlib.sha256(content).hexdigest())
        for n, content in enumerate(shard_bytes)
    ]
    assert (
        collect_sorted_rows(second_run.read("manifest"), "shard", "sha256") == digests
    )


def test_shard_token_counts_sum_to_sample_corpus_total(
    spark, small_corpus, merge_encode
):
    lengths = [
        len(merge_encode(row["text"])) + 1
        for row in read_table_rows(small_corpus, "documents")
    ]
    token_counts = collect_sorted_rows(
        jobs.write_training_shards(spark, small_corpus), "n_tokens"
    )
    assert sum(n_tokens for (n_tokens,) in token_counts) == sum(lengths)


def test_empty_input_writes_no_shards(spark, tokenizer):
    run = write_shards(make_documents(spark, []), tokenizer)
    assert read_shards(run).isEmpty()
    assert list(iter_sequences(run.folder)) == []
