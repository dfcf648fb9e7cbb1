"""Byte-level BPE as column functions: encode, decode, append and edit.

All functions process whole texts within their partition, so there is no shuffle, and duplicate
rows produce duplicate results. Null text is treated as empty. Special token strings are encoded
as ordinary text. Letters and digits follow Unicode 16.0, so the token ids match those of the
tiktoken library.
"""

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.llm.batches import (
    as_binaries,
    as_lists,
    as_struct,
    lengths_to_offsets,
    apply_batched_udf,
    sanitize_text,
)
from framelake.llm.prefix_bpe import PrefixEncoder, prefix_encoder
from framelake.storage import files

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

# Letters and digits added after Unicode 16.0. The ``regex`` package recognizes them,
# but tiktoken treats them as symbols when splitting.
_NEWER_UNICODE_CHARS = r"""
    ՘ ֋-֌ ࢏ ౜ ೜ ₏ ₝-₟ ꟎-꟏ ꟒ ꟔
    ꟝ ꟢ ꟱ ꭬-꭭ \U000107BB-\U000107BF \U00010940-\U00010959
    \U00010EC5-\U00010EC7 \U00010ED9-\U00010EEE \U00011B0A \U00011DB0-\U00011DDB
    \U00011DE0-\U00011DE9 \U00011DF1 \U0001246F \U00012475-\U0001247F \U00012550-\U00012686
    \U00016EA0-\U00016EB8 \U00016EBB-\U00016ED3 \U00016FF2-\U00016FF6 \U000187F8-\U000187FF
    \U00018CD6-\U00018CDA \U00018D09-\U00018D20 \U00018D80-\U00018DF2 \U00018E00-\U00019191
    \U000191A0-\U000191D2 \U0001B123-\U0001B128 \U0001B168 \U0001D6A6 \U0001DF1F-\U0001DF24
    \U0001DF2B-\U0001DF81 \U0001DF90-\U0001DF96 \U0001DFCD-\U0001DFFF \U0001E6C0-\U0001E6DE
    \U0001E6E0-\U0001E6E2 \U0001E6E4-\U0001E6E5 \U0001E6E7-\U0001E6ED \U0001E6F0-\U0001E6F4
    \U0001E6FE-\U0001E6FF \U0002B73A-\U0002B73F \U0002B81E \U0002CEA2-\U0002CEAD
    \U000323B0-\U00033479 \U0003D000-\U0003FC3F""".split()
# The leading range lets the search quickly skip Latin, Greek and Cyrillic text.
_NEWER_UNICODE_REGEX = re.compile(
    rf"[՘-\U0010FFFF](?<=[{''.join(_NEWER_UNICODE_CHARS)}])"
)

# A space followed by non-whitespace always starts a piece, regardless of the surrounding text.
_STABLE_BOUNDARY = re.compile(r" (?=\S)")
_LAST_STABLE_BOUNDARY = re.compile(r".*(?= \S)", re.DOTALL)

_EDITABLE_SCHEMA = "struct<text: string, last_tokens: array<int>>"
_EDITABLE_TYPE = pa.struct({"text": pa.string(), "last_tokens": pa.list_(pa.int32())})


class Tokenizer:
    """BPE tokenizer backed by a ``.tiktoken`` rank file, by default the one in ``$TOKENIZER_DIR``.

    The file is read once and serialized with the tasks, so executors need no local copy.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        self.rank_file = files.read_bytes(os.fspath(path))

    @property
    def n_ids(self) -> int:
        """The highest token id plus one."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        return apply_batched_udf(
            partial(encode_texts, self.rank_file), "array<int>", sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; return null if the array is null or has an unknown id."""
        return apply_batched_udf(partial(_decode, self.rank_file), "binary", ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in one UDF call, returning a struct of ``ids`` and ``decoded`` bytes.

        If ``packed`` is true, the ids are one binary value of little-endian uint32 integers.
        """
        return_type = (
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
        )
        return apply_batched_udf(
            partial(_round_trip, self.rank_file, packed),
            return_type,
            sanitize_text(text),
        )

    def editable(self, text: Column | str) -> Column:
        """Return a struct of ``text`` and ``last_tokens``, the last token of each byte prefix.

        Store it for texts that will change: ``append`` and ``edit`` then recompute only the entries
        near the change, and ``ids`` recovers the encoding from the prefix table.
        """
        return self._per_row(
            _encode_editable, _EDITABLE_SCHEMA, _EDITABLE_TYPE, sanitize_text(text)
        )

    def edit(
        self,
        editable: Column | str,
        start: Column | str,
        end: Column | str,
        text: Column | str,
    ) -> Column:
        """Replace the code points in the zero-based range ``[start, end)`` with ``text``.

        Bounds are clamped to the text, and a null bound means the end of the text.
        """
        args = editable, start, end, sanitize_text(text)
        return self._per_row(_apply_edit, _EDITABLE_SCHEMA, _EDITABLE_TYPE, *args)

    def append(self, editable: Column | str, text: Column | str) -> Column:
        """Append ``text`` to an editable text."""
        end = F.lit(None).cast("long")
        return self.edit(editable, end, end, text)

    def ids(self, editable: Column | str) -> Column:
        """Return the token ids of an editable text, identical to the output of ``encode``."""
        return self._per_row(_ids, "array<int>", pa.list_(pa.int32()), editable)

    def _per_row(
        self, func: Callable, return_type: str, arrow_type: pa.DataType, *args
    ) -> Column:
        rank_file = self.rank_file

        def process_batch(*columns: pa.Array) -> pa.Array:
            process_row = partial(func, prefix_encoder(rank_file))
            return pa.array(
                list(map(process_row, *(c.to_pylist() for c in columns))), arrow_type
            )

        return apply_batched_udf(process_batch, return_type, *args)


def encode_texts(rank_file: bytes, texts: pa.Array) -> pa.Array:
    """Encode an Arrow array of non-null texts to token ids, encoding each distinct piece once."""
    pieces = pa.array(list(map(_pretokenize, texts.to_pylist())), pa.list_(pa.string()))
    dict_encoded = pieces.values.dictionary_encode()
    ids = (
        prefix_encoder(rank_file)
        .encode(dict_encoded.dictionary)
        .take(dict_encoded.indices)
    )
    return as_lists(ids.values, ids.offsets.take(pieces.offsets))


def _pretokenize(text: str) -> list[str]:
    """Split text with ``SPLIT_PATTERN``, treating characters newer than Unicode 16.0 as symbols."""
    masked = text if text.isascii() else _NEWER_UNICODE_REGEX.sub("#", text)
    pieces = _SPLIT_REGEX.findall(masked, concurrent=False)
    if masked == text:
        return pieces
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pieces), initial=0))
    ]


@lru_cache(maxsize=1)
def _token_bytes(rank_file: bytes) -> pa.Array:
    tokens = prefix_encoder(rank_file).tokens
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode(rank_file: bytes, rows: pa.Array) -> pa.Array:
    vocab = _token_bytes(rank_file)
    ids = rows.flatten().fill_null(-1).to_numpy()
    token_bytes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        rows.is_valid(), pc.binary_join(as_lists(token_bytes, offsets), b""), None
    )


def _round_trip(rank_file: bytes, packed: bool, texts: pa.Array) -> pa.Array:
    ids = encode_texts(rank_file, texts)
    decoded = _decode(rank_file, ids)
    if packed:
        ids = as_binaries(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
    return as_struct(ids=ids, decoded=decoded)


def _encode_editable(encoder: PrefixEncoder, text: str) -> dict:
    return _apply_edit(encoder, None, 0, 0, text)


def _ids(encoder: PrefixEncoder, editable: dict | None) -> list[int]:
    return encoder.walk_back(editable["last_tokens"]) if editable else []


def _apply_edit(
    encoder: PrefixEncoder,
    editable: dict | None,
    start: int | None,
    end: int | None,
    insert: str,
) -> dict:
    """Re-tokenize between the stable boundaries around an edit, reusing valid table entries."""
    text, table = (editable["text"], editable["last_tokens"]) if editable else ("", [])
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = len(text) if end is None else min(max(end, start), len(text))
    before = _LAST_STABLE_BOUNDARY.match(text, 0, start)
    after = _STABLE_BOUNDARY.search(text, end)
    low = before.end() if before else 0
    high = after.start() if after else len(text)

    entries = table[: len(text[:low].encode())]
    old_pieces = [piece.encode() for piece in _pretokenize(text[low:high])]
    old_offsets = list(accumulate(map(len, old_pieces), initial=len(entries)))
    old_pieces_by_offset = dict(zip(old_offsets, old_pieces))
    for piece in map(
        str.encode, _pretokenize(text[low:start] + insert + text[end:high])
    ):
        offset = len(entries)
        prefix_len = len(
            os.path.commonprefix([piece, old_pieces_by_offset.get(offset, b"")])
        )
        entries += encoder.table(piece, table[offset : offset + prefix_len])
    return {
        "text": text[:start] + insert + text[end:],
        "last_tokens": entries + table[old_offsets[-1] :],
    }
