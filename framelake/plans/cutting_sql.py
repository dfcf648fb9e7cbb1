"""DuckDB reference queries that compute the ``plans.cutting`` manifests without writing files."""

from framelake.plans.shared_sql import (
    CLIP_ROWS_CTES,
    FRAME_FEATURE_CTES,
    SEARCH_CTES,
    TIMELINE_CTES,
    colour_scores,
    md5_agg,
)
from framelake.plans.timeline_sql import SHOT_FRAMES_CTES

_SILENT_CLIP_AGGREGATES = f"""
    count(*) AS n_frames, min(kept.ts_us) AS first_ts_us, max(kept.ts_us) AS last_ts_us,
    {md5_agg("image.data", "kept.ts_us")} AS pixels_md5"""

SILENT_SEGMENTS = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, start_us, start_us || '-' || regexp_extract(file_path, '[^/]*$') AS file_name,
           {_SILENT_CLIP_AGGREGATES}
    FROM slots JOIN kept USING (video_id)
    WHERE ts_us >= start_us AND (before_us IS NULL OR before_us < start_us + 30000000)
    GROUP BY ALL"""

SEGMENTS_WITH_AUDIO = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, start_us, count(pixels) AS n_frames, count(sound) AS n_audio,
           {md5_agg("pixels", "ts_us, seq")} AS pixels_md5,
           {md5_agg("sound", "ts_us, seq")} AS sound_md5
    FROM slots JOIN (
        SELECT video_id, seq, ts_us, image.data AS pixels, NULL AS sound FROM kept
        UNION ALL
        SELECT DISTINCT video_id, seq, ts_us, NULL, a.samples FROM audio_frames a
        WHERE a.samples IS NOT NULL
    ) USING (video_id)
    WHERE ts_us >= start_us AND ts_us < start_us + 30000000 GROUP BY ALL"""

REQUESTED_CLIPS = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {CLIP_ROWS_CTES}
    SELECT clip_id, video_id, count(pixels) AS n_frames, count(sound) AS n_audio,
           min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
           {md5_agg("pixels", "place")} AS pixels_md5,
           {md5_agg("sound", "place")} AS sound_md5
    FROM clip_rows GROUP BY ALL"""

EXPORTED_FRAMES = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT clip_id, ts_us, video_id, 'video-frame-' || ts_us || '.png' AS file_name,
           image.width, image.height, image.nchannels, md5(image.data) AS pixels_md5
    FROM requested"""

_FRAME_SHOT_SCORES = colour_scores(
    "typicality",
    "FROM shot_frames",
    *("frame_bins", "video_id, ts_us"),
    *("shot_bins", "video_id, shot_no"),
)

KEY_FRAMES = f"""
    WITH RECURSIVE {SHOT_FRAMES_CTES},
    shot_bins AS (
        SELECT video_id, shot_no, bin, sum(n) AS n
        FROM shot_frames JOIN frame_bins USING (video_id, ts_us) GROUP BY ALL),
    {_FRAME_SHOT_SCORES}
    SELECT video_id, shot_no, ts_us, similarity, md5(image.data) AS pixels_md5
    FROM typicality JOIN kept USING (video_id, ts_us)
    QUALIFY row_number() OVER (
        PARTITION BY video_id, shot_no ORDER BY round(similarity, 9) DESC, ts_us) = 1"""

STORYBOARDS = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES},
    sheets AS (SELECT video_id, start_us, count(*)::INT AS n_tiles FROM samples GROUP BY ALL),
    canvas AS (
        SELECT *, spot // 96 // 16 * 6 + spot % 96 // 16 AS sample_no,
               spot // 96 % 16 * 16 + spot % 16 AS i
        FROM sheets, range(96 * 80) spots(spot))
    SELECT video_id, start_us, n_tiles,
           md5(unhex(string_agg(coalesce(printf('%02x%02x%02x', b, g, r), '000000'), ''
                                ORDER BY spot))) AS pixels_md5
    FROM canvas LEFT JOIN (FROM samples JOIN frame_thumbnails USING (video_id, ts_us))
        USING (video_id, start_us, sample_no, i)
    GROUP BY ALL"""

MATCH_PREVIEWS = f"""
    WITH RECURSIVE {SEARCH_CTES}
    SELECT query_id, video_id, matches.ts_us, similarity, {_SILENT_CLIP_AGGREGATES}
    FROM matches JOIN kept USING (video_id)
    WHERE round(similarity, 9) >= 0.9 AND kept.ts_us >= matches.ts_us - 5000000
      AND (before_us IS NULL OR before_us < matches.ts_us + 5000000)
    GROUP BY ALL"""
