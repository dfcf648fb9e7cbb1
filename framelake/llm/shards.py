"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated in ``doc_id`` order, each followed by an end token, and the stream is
split into fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its position
in training order. Each shard stores a fixed range of slots contiguously, so a trainer reads the
files sequentially and can resume at any slot with a single seek.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions.arrow import get_binary_buffer, column_to_numpy
from framelake.llm.batches import (
    as_binaries,
    lengths_to_offsets,
    apply_batched_udf,
    iter_runs,
    sanitize_text,
)
from framelake.llm.bpe import Tokenizer, encode_texts
from framelake.llm.feistel import Permutation
from framelake.operators.joins import get_parallelism, repartition_across_cores
from framelake.operators.ordered import with_preceding_sum
from framelake.storage import files
from framelake.storage.runs import Run, new_run
from framelake.storage.scratch import materialize, new_scratch_path

_LAYOUT_FILE = "layout.json"
_MANIFEST_SCHEMA = "shard bigint, file_name string, first_slot bigint, n_sequences bigint, sha256 string"
_FRAGMENT_SCHEMA = "slot bigint, offset int, ids binary"
_STAGED_DOCUMENTS, _ROWS_AT_ONCE = 500_000, 256


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read shards. Callers set the first three fields, the writer the rest."""

    sequence_tokens: int = 2048
    shard_sequences: int = 4096
    key: str = "epoch-0"
    end_id: int = 0
    n_tokens: int = 0

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if every id fits, otherwise uint32."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.id_type.itemsize

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last one in the stream is padded with end tokens."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of shards. Only the last one can be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def order(self) -> Permutation:
        """The permutation that maps sequence numbers in the stream to slots and back."""
        return Permutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
    n_waves: int = 2,
) -> Run:
    """Tokenize documents (``doc_id``, ``text``) and publish the shards as a run in ``output_path``.

    The run contains ``shards/``, ``layout.json``, a file ``manifest`` and a ``documents`` table
    with the ``start`` offset in the stream and ``n_tokens`` for each ``doc_id``. The output bytes
    depend only on the input rows and the layout. Tokens are shuffled once, in ``n_waves`` shard
    ranges, so executor disks hold only one wave of shuffle data at a time.

    Null text is treated as empty and produces only an end token. Null ids sort first, ties on id
    are broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty
    input produces a run with no shards.
    """
    spark = docs.sparkSession
    layout = replace(layout, end_id=tokenizer.n_ids)
    staging = files.fresh_folder(
        new_scratch_path(spark, "tokens"), "staged", keep=False
    )
    with new_run(spark, output_path) as run, staging as folder:
        offsets = _compute_stream_offsets(
            _stage_tokenized_docs(docs, tokenizer, layout, folder)
        )
        layout = replace(
            layout, n_tokens=offsets.agg(F.sum("n_tokens")).first()[0] or 0
        )
        run.write("documents", offsets.select("doc_id", "start", "n_tokens"))

        # Group offsets by staged file, since they are far cheaper to shuffle than the tokens.
        starts = F.sort_array(F.collect_list(F.struct("row", "start")))["start"]
        staged = materialize(
            repartition_across_cores(
                offsets.groupBy("file").agg(starts.alias("starts"))
            )
        )
        boundaries = sorted(
            {layout.n_shards * wave // n_waves for wave in range(n_waves + 1)}
        )
        manifests = [
            _write_wave(staged, layout, range(*bounds), run.path("shards"))
            for bounds in zip(boundaries, boundaries[1:])
        ]
        manifests = manifests or [spark.createDataFrame([], _MANIFEST_SCHEMA)]
        run.write("manifest", reduce(DataFrame.union, manifests))
        layout_dict = asdict(layout) | {"id_type": layout.id_type.str}
        files.write_bytes(run.path(_LAYOUT_FILE), json.dumps(layout_dict).encode())
    return run


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout of the run in ``folder``."""
    layout_dict = json.loads(files.read_bytes(f"{folder}/{_LAYOUT_FILE}"))
    return ShardLayout(**{name: layout_dict[name] for name in asdict(ShardLayout())})


def iter_sequences(
    folder: str, start_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``start_slot``."""
    layout = read_layout(folder)
    end_slot = (
        layout.n_sequences if end_slot is None else min(end_slot, layout.n_sequences)
    )
    for shard, slots in groupby(
        range(start_slot, end_slot), lambda n: n // layout.shard_sequences
    ):
        with files.open_input(f"{folder}/shards/{_file_name(shard)}") as stream:
            stream.seek(
                max(start_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(stream.read(layout.stride), layout.id_type)


def read_shards(run: Run, start_slot: int = 0) -> DataFrame:
    """Read each sequence's location, ``sequence_no`` and packed ``ids`` from ``start_slot`` on."""
    layout = read_layout(run.folder)
    slot_ranges = run.read("manifest").selectExpr(
        f"greatest(first_slot, {start_slot:d}L) AS start",
        "first_slot + n_sequences AS end",
    )
    read = partial(_read_ranges, run.folder, layout)
    schema = "slot bigint, sequence_no bigint, ids binary"
    sequences = repartition_across_cores(slot_ranges.filter("start < end")).mapInArrow(
        read, schema
    )
    seq_len = layout.sequence_tokens
    seqs_per_shard = layout.shard_sequences
    return sequences.selectExpr(
        "slot",
        f"slot div {seqs_per_shard} AS shard",
        f"slot % {seqs_per_shard} * {layout.stride} AS byte_offset",
        "sequence_no",
        f"least({layout.n_tokens}L - sequence_no * {seq_len}, {seq_len}) AS n_tokens",
        "ids",
    )


def _file_name(shard: int) -> str:
    return f"{shard:08d}.bin"


def _stage_tokenized_docs(
    docs: DataFrame, tokenizer: Tokenizer, layout: ShardLayout, folder: str
) -> DataFrame:
    """Tokenize once into shared storage, since assigning slots requires every document's length."""
    ids = apply_batched_udf(
        partial(_packed_ids, tokenizer.rank_file, layout),
        "binary",
        sanitize_text("text"),
    )
    df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), ids.alias("ids"))
    df = df.withColumn("n_tokens", F.expr(f"length(ids) div {layout.id_type.itemsize}"))
    df.write.option("maxRecordsPerFile", _STAGED_DOCUMENTS).parquet(
        folder, compression="zstd"
    )
    return docs.sparkSession.read.schema(df.schema).parquet(folder)


def _compute_stream_offsets(staged: DataFrame) -> DataFrame:
    """Compute ``start`` for each staged ``file`` and ``row`` by a range-partitioned prefix sum."""
    order_by = ["doc_id", "text_hash", "file", "row"]
    sizes = staged.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )
    partitioned = sizes.drop("ids").repartitionByRange(
        get_parallelism(staged.sparkSession), *order_by
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    return materialize(
        with_preceding_sum(
            partitioned, "start", "n_tokens", [], order_by, F.col("range")
        )
    )


def _write_wave(
    staged: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> DataFrame:
    """Write a range of shards and return their manifest rows.

    Slots are dense, so shards can be partitioned evenly without sampling for range boundaries.
    """
    n_tasks = min(len(shards), get_parallelism(staged.sparkSession))
    shard_index = f"slot div {layout.shard_sequences} - {shards.start}"
    fragments = staged.mapInArrow(
        partial(_split_into_fragments, layout, shards), _FRAGMENT_SCHEMA
    )
    partitioned = fragments.repartitionById(
        n_tasks, F.expr(f"int(({shard_index}) * {n_tasks} div {len(shards)})")
    )
    ordered = partitioned.sortWithinPartitions("slot", "offset")
    return materialize(
        ordered.mapInArrow(partial(_write_files, layout, folder), _MANIFEST_SCHEMA)
    )


def _packed_ids(rank_file: bytes, layout: ShardLayout, texts: pa.Array) -> pa.Array:
    encoded = encode_texts(rank_file, texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(
        encoded.values.to_numpy().astype(layout.id_type), offsets[1:], layout.end_id
    )
    return as_binaries(ids, (offsets + np.arange(len(offsets))) * ids.itemsize)


def _read_staged_documents(
    listings: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield document start offsets and packed ids from the listed files, in small batches."""
    for file, starts in (row for batch in listings for row in zip(*batch.columns)):
        starts = starts.values.to_numpy()
        with files.open_input(unquote(file.as_py())) as stream:
            reader = pq.ParquetFile(stream, buffer_size=1 << 20)
            for batch in reader.iter_batches(
                _ROWS_AT_ONCE, columns=["ids"], use_threads=False
            ):
                yield starts[: len(batch)], batch["ids"]
                starts = starts[len(batch) :]


def _split_into_fragments(
    layout: ShardLayout, shards: range, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and assign each fragment to its slot."""
    seq_len = layout.sequence_tokens
    itemsize = layout.id_type.itemsize
    for starts, ids in _read_staged_documents(listings):
        ends = starts + pc.binary_length(ids).to_numpy() // itemsize
        n_fragments = (ends - 1) // seq_len - starts // seq_len + 1
        doc_idx = np.repeat(np.arange(len(ids)), n_fragments)
        seq_nums = (
            starts[doc_idx] // seq_len
            + np.arange(len(doc_idx))
            - lengths_to_offsets(n_fragments)[doc_idx]
        )
        fragment_starts = np.maximum(starts[doc_idx], seq_nums * seq_len)
        sizes = np.minimum(ends[doc_idx], (seq_nums + 1) * seq_len) - fragment_starts
        payloads = as_binaries(
            get_binary_buffer(ids), lengths_to_offsets(sizes * itemsize)
        )
        if layout.n_tokens in ends and (n_padding := -layout.n_tokens % seq_len):
            padding = np.full(n_padding, layout.end_id, layout.id_type).tobytes()
            payloads = pa.concat_arrays([payloads, pa.array([padding])])
            fragment_starts = np.append(fragment_starts, layout.n_tokens)
        slots = layout.order.slots(fragment_starts // seq_len)
        fragments = {
            "slot": slots,
            "offset": (fragment_starts % seq_len).astype(np.int32),
            "ids": payloads,
        }
        shard = slots // layout.shard_sequences
        yield pa.record_batch(fragments).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )


def _write_files(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shard_chunks() -> Iterator[tuple[int, pa.Buffer]]:
        for batch in batches:
            shards = column_to_numpy(batch, "slot") // layout.shard_sequences
            for start, end in iter_runs(shards):
                yield int(shards[start]), get_binary_buffer(batch["ids"][start:end])

    for shard, chunks in groupby(iter_shard_chunks(), itemgetter(0)):
        digest = hashlib.sha256()
        with files.create(f"{folder}/{_file_name(shard)}") as stream:
            for _, chunk in chunks:
                stream.write(chunk)
                digest.update(chunk)
            n_bytes = stream.tell()
        manifest_row = {
            "shard": shard,
            "file_name": _file_name(shard),
            "first_slot": shard * layout.shard_sequences,
            "n_sequences": n_bytes // layout.stride,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _read_ranges(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slot_range in (row for batch in batches for row in batch.to_pylist()):
        for start in range(slot_range["start"], slot_range["end"], _ROWS_AT_ONCE):
            slots = np.arange(start, min(start + _ROWS_AT_ONCE, slot_range["end"]))
            ids = [
                sequence.tobytes()
                for sequence in iter_sequences(folder, start, start + len(slots))
            ]
            seq_nums = layout.order.numbers(slots)
            yield pa.record_batch({"slot": slots, "sequence_no": seq_nums, "ids": ids})
