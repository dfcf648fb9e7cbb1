"""DuckDB reference queries for the final results of ``plans.streams``, run over the full tables."""

from framelake.plans.shared_sql import (
    ACCEPTED_HASHES_CTE,
    CLIP_ROWS_CTES,
    QUERY_FEATURE_CTES,
    SEARCH_CTES,
    TIMELINE_CTES,
    UPLOADS_CTES,
    colour_scores,
    hash_hex,
    pictures,
    is_usable_sql,
)

HOURLY_FRAME_COUNTS = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(decoded_at))) AS hour_start,
           count(*) FILTER (is_stored) AS n_stored, count(*) FILTER (NOT is_stored) AS n_rejected,
           count(DISTINCT video_id) AS n_videos
    FROM (SELECT DISTINCT *, coalesce(ts_us >= 0, false) AND {is_usable_sql()} AS is_stored FROM frames)
    GROUP BY ALL"""

RUNNING_MATCHES = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT matches.*, count(*) AS n_samples
    FROM matches JOIN samples USING (video_id) GROUP BY ALL"""

_VALID_FRAME_SCORES = colour_scores(
    "scores",
    "SELECT query_id, video_id, frame_no, ts_us FROM query_images, showable",
    *("shown_bins", "video_id, frame_no"),
    *("query_bins", "query_id"),
)

_HITS_CTES = f"""{TIMELINE_CTES}, {pictures("shown", "video_id, frame_no", "showable")}, {QUERY_FEATURE_CTES},
    {_VALID_FRAME_SCORES},
    hits AS (FROM scores WHERE round(similarity, 9) >= 0.9)"""

ALERTS = f"""
    WITH RECURSIVE {_HITS_CTES}
    SELECT hits.*, hamming(f.cells, q.cells)::INT AS distance
    FROM hits JOIN shown_hashes f USING (video_id, frame_no) JOIN query_hashes q USING (query_id)
    WHERE distance <= 25"""

APPEARANCE_LOG = f"""
    WITH RECURSIVE {_HITS_CTES},
    gaps AS (
        SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY query_id, video_id ORDER BY ts_us) AS gap
        FROM (SELECT DISTINCT query_id, video_id, ts_us FROM hits))
    SELECT query_id, video_id, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
           count(*) AS n_hits
    FROM (
        SELECT *, count(*) FILTER (gap > 3000000)
                      OVER (PARTITION BY query_id, video_id ORDER BY ts_us) AS run
        FROM gaps)
    GROUP BY query_id, video_id, run"""

REQUEST_OUTCOMES = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {CLIP_ROWS_CTES}
    SELECT DISTINCT clip_id,
           CASE WHEN added_at IS NULL THEN 'unknown_video'
                WHEN NOT coalesce(start_us < end_us, false) THEN 'bad_range'
                WHEN held.n_frames IS NULL THEN 'empty' ELSE 'done' END AS status,
           coalesce(held.n_frames, 0) AS n_frames, coalesce(held.n_audio, 0) AS n_audio
    FROM clip_requests LEFT JOIN videos USING (video_id) LEFT JOIN (
        SELECT clip_id, count(pixels) AS n_frames, count(sound) AS n_audio
        FROM clip_rows GROUP BY ALL) held USING (clip_id)"""

SEGMENTED_UPLOADS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, status, count(DISTINCT start_us) AS n_segments, count(ts_us) AS n_frames
    FROM uploads LEFT JOIN file_segments USING (file_id) GROUP BY ALL"""

CURRENT_UPLOADS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_path, file_id, duration_us, width, height, count(*) OVER same_path AS n_uploads
    FROM readable WINDOW same_path AS (PARTITION BY file_path)
    QUALIFY row_number() OVER (same_path ORDER BY modified_at DESC, file_id DESC) = 1"""

CURRENT_ASSET_HASHES = f"""
    WITH {ACCEPTED_HASHES_CTE}
    SELECT asset_id, hash_id, {hash_hex()} AS hash_hex, count(*) OVER asset AS n_versions
    FROM accepted WINDOW asset AS (PARTITION BY asset_id)
    QUALIFY row_number() OVER (asset ORDER BY stored_at DESC, hash_id DESC) = 1"""

REFRESHED_INDEX = f"""
    WITH winners AS (
        FROM image_changes WHERE change_kind = 'delete' OR change_kind = 'put' AND {is_usable_sql()}
        QUALIFY row_number() OVER (
            PARTITION BY image_id ORDER BY changed_at DESC, change_id DESC) = 1),
    entries AS (
        SELECT image_id, image, change_id FROM winners WHERE change_kind = 'put'
        UNION ALL SELECT image_id, image, NULL FROM images ANTI JOIN winners USING (image_id)),
    {pictures("entry", "image_id", "entries")}
    SELECT image_id, {hash_hex()} AS hash_hex, change_id
    FROM entries JOIN entry_hashes USING (image_id)"""
