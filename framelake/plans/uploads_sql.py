"""DuckDB reference queries for the video jobs in ``plans.uploads``."""

from framelake.plans.shared_sql import (
    FRAME_FEATURE_CTES,
    QUERY_FEATURE_CTES,
    TIMELINE_CTES,
    UPLOADS_CTES,
    colour_scores,
    md5_agg,
    pictures,
)

_IN_RANGE = "ts_us >= 25000000 AND ts_us - frame_us < 35000000"
_FRAME_AGGREGATES = (
    "count(*) AS n_frames, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us"
)

VIDEO_CATALOGUE = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, uploads.status, n_frames, duration_us, 1000000 / r.frame_us AS frame_rate,
           r.width, r.height, file_format, video_codec, video_bitrate, audio_channels, sample_rate,
           audio_codec, audio_bitrate
    FROM uploads LEFT JOIN readable r USING (file_id)"""

DECODED_FRAMES = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, frame_no, ts_us, width, height, md5(pixels) AS pixels_md5 FROM file_frames"""

DECODED_FRAMES_AND_AUDIO = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, 2 * frame_no AS seq, 'video' AS kind, ts_us, octet_length(pixels) AS n_bytes,
           md5(pixels) AS bytes_md5
    FROM file_frames
    UNION ALL
    SELECT file_id, 2 * frame_no + 1, 'audio', ts_us, octet_length(piece), md5(piece)
    FROM file_frames WHERE piece IS NOT NULL"""

_FILE_SCORES = colour_scores(
    "scores",
    "SELECT query_id, file_id, ts_us FROM query_images, samples",
    *("sample_bins", "file_id, ts_us"),
    *("query_bins", "query_id"),
)

BEST_MOMENTS = f"""
    WITH RECURSIVE {UPLOADS_CTES},
    samples AS (
        SELECT file_id, min(ts_us) AS ts_us FROM file_frames GROUP BY file_id, ts_us // 30000000
        UNION ALL
        SELECT file_id, min(later.ts_us) FROM samples JOIN file_frames later USING (file_id)
        WHERE later.ts_us >= samples.ts_us + 1000000
          AND later.ts_us // 30000000 = samples.ts_us // 30000000
        GROUP BY file_id, samples.ts_us),
    sampled AS (
        SELECT file_id, ts_us, struct_pack(width, height, nchannels := 3, data := pixels) AS image
        FROM samples JOIN file_frames USING (file_id, ts_us)),
    {pictures("sample", "file_id, ts_us", "sampled")}, {QUERY_FEATURE_CTES}, {_FILE_SCORES}
    SELECT query_id, file_id, if(found, ts_us, 0) AS ts_us, if(found, similarity, 0) AS similarity,
           n_samples
    FROM (
        SELECT *, round(similarity, 9) > 0 AS found, count(*) OVER pair AS n_samples FROM scores
        WINDOW pair AS (PARTITION BY query_id, file_id)
        QUALIFY row_number() OVER (pair ORDER BY round(similarity, 9) DESC, ts_us) = 1)"""

SILENT_SEGMENTS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, start_us, start_us || '-' || name AS file_name, {_FRAME_AGGREGATES},
           {md5_agg("pixels", "ts_us")} AS pixels_md5, width, height, frame_us
    FROM file_segments GROUP BY ALL"""

_CLIP_COLUMNS = rf"""
    if(contains(name, '.'), regexp_replace(name, '(\.[^.]*)$', '.output\1'), name || '.output')
        AS file_name,
    {_FRAME_AGGREGATES},
    coalesce(sum(octet_length(heard)), 0)::BIGINT AS sound_bytes,
    {md5_agg("pixels", "ts_us")} AS pixels_md5,
    {md5_agg("heard", "ts_us")} AS sound_md5"""

CLIPS = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, {_CLIP_COLUMNS}
    FROM (SELECT *, if(ts_us < 35000000, piece, NULL) AS heard FROM file_frames WHERE {_IN_RANGE})
    GROUP BY ALL"""

REQUESTED_CLIPS = f"""
    WITH {UPLOADS_CTES}
    SELECT clip_id, file_id, {_CLIP_COLUMNS}
    FROM (
        SELECT *, if(ts_us < end_us, piece, NULL) AS heard
        FROM (SELECT DISTINCT * FROM file_clip_requests) JOIN file_frames USING (file_id)
        WHERE start_us < end_us AND ts_us >= start_us
          AND (frame_no = 0 OR ts_us - frame_us < end_us))
    GROUP BY ALL"""

_FILE_FEATURE_CTES = f"""
    decoded AS (
        SELECT file_id, ts_us, struct_pack(width, height, nchannels := 3, data := pixels) AS image
        FROM file_frames),
    {pictures("picture", "file_id, ts_us", "decoded")}"""

_HASH_MATCH_SCORES = colour_scores(
    "scores",
    """SELECT query_id, file_id, ts_us FROM query_hashes q, picture_hashes p
       WHERE hamming(q.cells, p.cells) <= 25""",
    *("picture_bins", "file_id, ts_us"),
    *("query_bins", "query_id"),
)

REMAINING_FOOTAGE = f"""
    WITH {UPLOADS_CTES}, {_FILE_FEATURE_CTES}, {QUERY_FEATURE_CTES}, {_HASH_MATCH_SCORES},
    hits AS (FROM scores WHERE round(similarity, 9) >= 0.9),
    judged AS (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY file_id ORDER BY ts_us) AS continued
        FROM (
            SELECT *, EXISTS (
                FROM hits a JOIN hits b USING (query_id, file_id)
                WHERE a.file_id = f.file_id AND f.ts_us BETWEEN a.ts_us AND b.ts_us
                  AND b.ts_us - a.ts_us <= 3000000) AS removed
            FROM file_frames f))
    SELECT file_id, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND NOT continued) AS n_cuts,
           count(*) FILTER (NOT removed) AS n_frames,
           coalesce(sum(octet_length(piece)) FILTER (NOT removed), 0)::BIGINT AS sound_bytes,
           {md5_agg("if(removed, NULL, pixels)", "ts_us")} AS pixels_md5,
           {md5_agg("if(removed, NULL, piece)", "ts_us")} AS sound_md5
    FROM (SELECT file_id FROM readable) LEFT JOIN judged USING (file_id) GROUP BY ALL"""

LONGEST_PASSAGES = f"""
    WITH RECURSIVE {UPLOADS_CTES}, {_FILE_FEATURE_CTES}, {TIMELINE_CTES}, {FRAME_FEATURE_CTES},
    equal_pictures AS (
        SELECT file_id, video_id, p.ts_us AS file_us, v.ts_us AS video_us,
               place - frame_no AS shift,
               frame_no - row_number() OVER (
                   PARTITION BY file_id, video_id, shift ORDER BY frame_no) AS run
        FROM picture_hashes p JOIN file_frames USING (file_id, ts_us)
        JOIN (
            SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts_us) AS place
            FROM frame_hashes) v USING (cells)
        WHERE cells != repeat('1', 256)),
    passages AS (
        SELECT file_id, count(*) AS n_frames, min(file_us) AS file_first_us,
               max(file_us) AS file_last_us, video_id, min(video_us) AS video_first_us,
               max(video_us) AS video_last_us
        FROM equal_pictures GROUP BY file_id, video_id, shift, run)
    SELECT * REPLACE (coalesce(n_frames, 0) AS n_frames)
    FROM (SELECT file_id FROM readable) LEFT JOIN passages USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY n_frames DESC, file_first_us, video_id, video_first_us) = 1"""

EXPORTED_FRAMES = f"""
    WITH {UPLOADS_CTES}
    SELECT file_id, ts_us, 'video-frame-' || ts_us || '.png' AS file_name, width, height,
           md5(pixels) AS pixels_md5
    FROM file_frames WHERE {_IN_RANGE}"""
