"""DuckDB SQL equivalents of the exact (non-approximate) results of ``plans.fingerprints``."""

from framelake.plans.shared_sql import (
    ACCEPTED_HASHES_CTE,
    FRAME_FEATURE_CTES,
    IMAGE_FEATURE_CTES,
    QUERY_FEATURE_CTES,
    TIMELINE_CTES,
    hash_hex,
)

IMAGE_HASHES = f"WITH {IMAGE_FEATURE_CTES} SELECT image_id, {hash_hex()} AS hash_hex FROM image_hashes"

PAIR_SIMILARITIES = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT pair_id, left_id, right_id, (256 - hamming(l.cells, r.cells)) / 256 AS similarity
    FROM image_pairs
    LEFT JOIN image_hashes l ON l.image_id = left_id
    LEFT JOIN image_hashes r ON r.image_id = right_id"""

IMPORTED_HASHES = f"""
    WITH {ACCEPTED_HASHES_CTE} SELECT hash_id, asset_id, encoding, {hash_hex()} AS hash_hex FROM accepted"""

HASH_AUDIT = """
    SELECT hash_id, encoding, n_symbols, reason IS NULL AS valid, reason
    FROM (
        SELECT DISTINCT hash_id,
               CASE WHEN hash_bits IS NOT NULL THEN 'bits' WHEN hash_text IS NOT NULL THEN 'text'
                    WHEN hash_packed IS NOT NULL THEN 'packed' END AS encoding,
               coalesce(len(hash_bits), length(hash_text), octet_length(hash_packed))::INT
                   AS n_symbols,
               CASE WHEN encoding IS NULL THEN 'missing'
                    WHEN n_symbols != if(encoding = 'packed', 32, 256) THEN 'wrong_length'
                    WHEN encoding = 'bits' AND len([c FOR c IN hash_bits IF c IN (0, 1)]) < 256
                      OR encoding = 'text' AND NOT regexp_full_match(hash_text, '[01]*')
                        THEN 'bad_symbol' END AS reason
        FROM stored_hashes)"""

EXPORTED_HASHES = f"""
    WITH {ACCEPTED_HASHES_CTE}
    SELECT hash_id, unhex({hash_hex()}) AS hash_packed, cells AS hash_text,
           array_to_string([substr(cells, 16 * y + 1, 16) || chr(10) FOR y IN range(16)], '')
               AS hash_grid
    FROM accepted"""

QUERY_DISTANCES = f"""
    WITH {ACCEPTED_HASHES_CTE}, {QUERY_FEATURE_CTES}
    SELECT query_id, hash_id, hamming(q.cells, a.cells)::INT AS distance,
           (256 - distance) / 256 AS similarity
    FROM query_hashes q, accepted a"""

IDENTICAL_HASHES = f"""
    WITH {ACCEPTED_HASHES_CTE}, {IMAGE_FEATURE_CTES}
    SELECT image_id, hash_id, asset_id FROM image_hashes JOIN accepted USING (cells)
    WHERE contains(cells, '0')"""

STILL_SOURCES = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}, {IMAGE_FEATURE_CTES}
    SELECT image_id, count(*) AS n_frames, count(DISTINCT f.video_id) AS n_videos,
           min(f.video_id) AS video_id, first(f.ts_us ORDER BY f.video_id, f.ts_us) AS ts_us
    FROM image_hashes JOIN frame_hashes f USING (cells) WHERE contains(cells, '0') GROUP BY ALL"""

RECURRING_PICTURES = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}
    SELECT {hash_hex()} AS hash_hex, n_frames
    FROM (SELECT cells, count(*) AS n_frames FROM frame_hashes GROUP BY ALL)
    WHERE 10000 * n_frames >= (SELECT count(*) FROM kept)"""
