"""DuckDB SQL equivalents of the exact (non-approximate) results of ``plans.search``."""

from framelake.plans.shared_sql import (
    IMAGE_FEATURE_CTES,
    QUERY_FEATURE_CTES,
    SEARCH_CTES,
    colour_scores,
    hash_hex,
)

_ORDER_BY_SIMILARITY = "ORDER BY round(similarity, 9) DESC"

BEST_MATCHES = f"WITH RECURSIVE {SEARCH_CTES} FROM matches"

SAMPLE_SCORES = f"""
    WITH RECURSIVE {SEARCH_CTES} SELECT query_id, video_id, ts_us, similarity FROM sample_scores"""

BEST_PER_SLOT = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id, video_id, start_us, n_samples, if(found, ts_us, start_us) AS ts_us,
           if(found, similarity, 0) AS similarity
    FROM (
        SELECT *, count(ts_us) OVER slot AS n_samples, round(similarity, 9) > 0 AS found
        FROM (FROM queries, slots) LEFT JOIN sample_scores USING (query_id, video_id, start_us)
        WINDOW slot AS (PARTITION BY query_id, video_id, start_us)
        QUALIFY row_number() OVER (slot {_ORDER_BY_SIMILARITY}, ts_us) = 1)"""

BEST_SLOTS = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id, video_id, m.ts_us // 30000000 * 30000000 AS start_us, m.ts_us, similarity,
           count(sample_no) AS n_samples
    FROM matches m LEFT JOIN samples USING (video_id) GROUP BY ALL"""

TOP_VIDEOS = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id {_ORDER_BY_SIMILARITY}, video_id)::INT AS place,
           video_id, ts_us, similarity
    FROM matches WHERE similarity > 0 QUALIFY place <= 10"""

APPEARANCES = f"""
    WITH RECURSIVE {SEARCH_CTES},
    hits AS (
        SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY query_id, video_id ORDER BY ts_us) AS gap
        FROM sample_scores WHERE round(similarity, 9) >= 0.9)
    SELECT query_id, video_id, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
           count(*) AS n_hits, max(similarity) AS similarity
    FROM (
        SELECT *, count(*) FILTER (gap > 3000000)
                      OVER (PARTITION BY query_id, video_id ORDER BY ts_us) AS run
        FROM hits)
    GROUP BY query_id, video_id, run"""

BEST_OF_ALL_FRAMES = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id, video_id, coalesce(best.ts_us, 0) AS ts_us,
           coalesce(best.similarity, 0) AS similarity, matches.similarity AS sampled_similarity,
           round(coalesce(best.similarity, 0), 9) >= 0.9
               AND round(matches.similarity, 9) < 0.9 AS missed
    FROM matches LEFT JOIN (
        FROM frame_scores WHERE round(similarity, 9) > 0
        QUALIFY row_number() OVER (PARTITION BY query_id, video_id {_ORDER_BY_SIMILARITY}, ts_us) = 1
    ) best USING (query_id, video_id)"""

BEST_IN_CLIPS = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id, clip_id, video_id, if(found, ts_us, start_us) AS ts_us,
           if(found, similarity, 0) AS similarity
    FROM (
        SELECT *, round(similarity, 9) > 0 AS found
        FROM requested JOIN frame_scores USING (video_id, ts_us)
        QUALIFY row_number() OVER (PARTITION BY query_id, clip_id {_ORDER_BY_SIMILARITY}, ts_us) = 1)"""

_HASH_DISTANCE_CTES = f"""{SEARCH_CTES},
    compared AS (
        SELECT s.*, hamming(f.cells, q.cells)::INT AS distance
        FROM sample_scores s JOIN frame_hashes f USING (video_id, ts_us)
        JOIN query_hashes q USING (query_id))"""

NEAREST_BY_HASH = f"""
    WITH RECURSIVE {_HASH_DISTANCE_CTES}
    SELECT query_id, video_id, ts_us, distance, (256 - distance) / 256 AS similarity FROM compared
    QUALIFY row_number() OVER (PARTITION BY query_id, video_id ORDER BY distance, ts_us) = 1"""

NEAREST_OF_SHORTLIST = f"""
    WITH RECURSIVE {_HASH_DISTANCE_CTES}
    SELECT query_id, video_id, count(*) OVER pair AS n_candidates, ts_us, distance, similarity
    FROM compared WHERE round(similarity, 9) >= 0.8
    WINDOW pair AS (PARTITION BY query_id, video_id)
    QUALIFY row_number() OVER (pair ORDER BY distance, round(similarity, 9) DESC, ts_us) = 1"""

_IMAGE_SCORES = colour_scores(
    "scores",
    "SELECT query_id, image_id FROM query_images, images",
    *("image_bins", "image_id"),
    *("query_bins", "query_id"),
)

TOP_IMAGES = f"""
    WITH {IMAGE_FEATURE_CTES}, {QUERY_FEATURE_CTES}, {_IMAGE_SCORES}
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id {_ORDER_BY_SIMILARITY}, image_id)::INT AS place,
           image_id, similarity
    FROM scores QUALIFY place <= 20"""

FRAME_INDEX = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT video_id, ts_us, start_us, n_pixels, histogram, {hash_hex()} AS hash_hex
    FROM samples JOIN frame_hashes USING (video_id, ts_us) JOIN (
        SELECT video_id, ts_us, sum(n)::BIGINT AS n_pixels,
               string_agg(bin || ':' || n, ',' ORDER BY bin) AS histogram
        FROM frame_bins GROUP BY ALL) USING (video_id, ts_us)"""
