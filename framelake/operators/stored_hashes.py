"""Hash records exchanged with other archives, encoded as bit arrays, text or packed bytes.

A record's value is the first non-null of ``hash_bits``, ``hash_text`` and ``hash_packed``, even if
that value is malformed. The rejection ``reason`` is one of ``missing``, ``wrong_length`` or
``bad_symbol``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.functions import hashes
from framelake.functions.columns import optimization_barrier

# Whitespace allowed in imported text hashes: space, tab, line feed, vertical tab, form feed
# and carriage return.
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

_ENCODING_SQL = """
    CASE WHEN hash_bits IS NOT NULL THEN 'bits'
         WHEN hash_text IS NOT NULL THEN 'text'
         WHEN hash_packed IS NOT NULL THEN 'packed' END AS encoding"""


def _validate_records(records: DataFrame, text_column: str, n_cells: int) -> DataFrame:
    n_symbols = f"coalesce(array_size(hash_bits), length({text_column}), length(hash_packed)) AS n_symbols"
    reason = f"""
        CASE WHEN encoding IS NULL THEN 'missing'
             WHEN n_symbols * if(encoding = 'packed', 8L, 1L) != {n_cells} THEN 'wrong_length'
             WHEN encoding = 'bits' AND size(array_except(hash_bits, array(0Y, 1Y))) > 0
               OR encoding = 'text' AND {text_column} RLIKE '[^01]' THEN 'bad_symbol' END AS reason"""
    return records.selectExpr("*", _ENCODING_SQL, n_symbols).selectExpr("*", reason)


def audit_records(records: DataFrame, n_cells: int = hashes.N_CELLS) -> DataFrame:
    """Validate records exactly as stored, adding ``encoding``, ``n_symbols`` and ``reason``."""
    return _validate_records(records, "hash_text", n_cells)


def parse_records(records: DataFrame) -> DataFrame:
    """Add each record's ``encoding`` and either its parsed hash ``fp`` or a rejection ``reason``.

    Unlike ``audit_records``, this ignores whitespace in text hashes.
    """
    stripped_text = F.regexp_replace("hash_text", _WHITESPACE_PATTERN, "")
    bit_string = F.expr("nvl(array_join(CAST(hash_bits AS array<string>), ''), _text)")
    validated = _validate_records(
        records.withColumn("_text", optimization_barrier(stripped_text)),
        "_text",
        hashes.N_CELLS,
    )
    fingerprint = (
        F.when(F.isnotnull("reason"), None)
        .when(F.isnull("_cells"), hashes.from_packed("hash_packed"))
        .otherwise(hashes.from_text("_cells"))
    )
    parsed = validated.withColumn("_cells", bit_string).withColumn(
        "fp", optimization_barrier(fingerprint)
    )
    return parsed.drop("_text", "_cells", "n_symbols")


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the distinct valid records, with ``fp`` in place of the stored value."""
    accepted = parse_records(records).filter("reason IS NULL")
    return accepted.drop("hash_bits", "hash_text", "hash_packed", "reason").distinct()


def rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed records in full with their ``reason``, deduplicated by ``hash_id``."""
    rejected = parse_records(records).filter("reason IS NOT NULL").drop("fp")
    return rejected.dropDuplicates(["hash_id"])


def with_encodings(fingerprints: DataFrame) -> DataFrame:
    """Replace ``fp`` with ``hash_packed``, ``hash_text`` and the 16-line ``hash_grid``."""
    encodings = {
        "hash_packed": hashes.to_packed(),
        "hash_text": hashes.to_text(),
        "hash_grid": hashes.to_grid(),
    }
    return fingerprints.withColumns(encodings).drop("fp")
