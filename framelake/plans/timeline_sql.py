"""DuckDB reference queries for ``plans.timeline``."""

from framelake.plans.shared_sql import (
    FRAME_FEATURE_CTES,
    TIMELINE_CTES,
    colour_scores,
    is_usable_sql,
)

FRAME_STATUSES = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, frame_no, f.ts_us, count(*) AS copies,
           CASE WHEN f.ts_us IS NULL OR f.ts_us < 0 THEN 'bad_time'
                WHEN f.image IS NULL THEN 'no_image'
                WHEN NOT {is_usable_sql("f.image")} THEN 'bad_image'
                WHEN kept.ts_us IS NULL THEN 'same_time' ELSE 'kept' END AS status,
           added_at IS NOT NULL AS catalogued
    FROM frames f LEFT JOIN kept USING (video_id, frame_no) LEFT JOIN videos USING (video_id)
    GROUP BY ALL"""

TIMELINE_AUDIT = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, added_at IS NOT NULL AS catalogued, count(ts_us) AS n_kept,
           (SELECT coalesce(max(frame_no) - count(DISTINCT frame_no) + 1, 0) FROM frames f
            WHERE f.video_id = ids.video_id AND frame_no >= 0) AS n_missing,
           max(ts_us) AS last_ts_us, max(ts_us - before_us) AS max_gap_us,
           if(duration_us IS NULL, NULL, count(*) FILTER (ts_us >= duration_us)) AS n_past_end,
           (SELECT count(*) FROM slots s ANTI JOIN samples USING (video_id, start_us)
            WHERE s.video_id = ids.video_id) AS n_empty_slots
    FROM (SELECT video_id FROM videos UNION SELECT video_id FROM frames) ids
    LEFT JOIN videos USING (video_id) LEFT JOIN kept USING (video_id)
    GROUP BY ids.video_id, added_at, duration_us"""

TIME_SLOTS = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, start_us, least(start_us + 30000000, duration_us) AS end_us FROM slots"""

SAMPLED_FRAMES = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, ts_us, start_us, sample_no, frame_no
    FROM samples JOIN kept USING (video_id, ts_us)"""

FRAMES_IN_RANGE = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT video_id, ts_us, frame_no, ts_us >= 35000000 AS closing FROM kept
    WHERE ts_us >= 25000000 AND (before_us IS NULL OR before_us < 35000000)"""

REQUESTED_FRAMES = f"""
    WITH RECURSIVE {TIMELINE_CTES}
    SELECT clip_id, ts_us, video_id, frame_no, ts_us >= end_us AS closing FROM requested"""

MERGED_REQUESTS = f"""
    WITH RECURSIVE {TIMELINE_CTES},
    openers AS (
        SELECT video_id, start_us FROM requests r
        WHERE NOT EXISTS (
            FROM requests earlier WHERE earlier.video_id = r.video_id
            AND earlier.start_us < r.start_us AND earlier.end_us >= r.start_us)),
    members AS (
        SELECT clip_id, video_id, r.end_us, max(openers.start_us) AS start_us
        FROM requests r JOIN openers USING (video_id) WHERE openers.start_us <= r.start_us
        GROUP BY ALL)
    SELECT m.video_id, m.start_us, max(m.end_us) AS end_us, count(DISTINCT clip_id) AS n_requests,
           count(DISTINCT ts_us) AS n_frames
    FROM members m LEFT JOIN requested USING (clip_id) GROUP BY ALL"""

_ADJACENT_FRAME_SCORES = colour_scores(
    "steps",
    "SELECT video_id, ts_us, before_us FROM kept",
    *("frame_bins", "video_id, ts_us"),
    *(
        "(SELECT video_id, ts_us AS before_us, bin, n FROM frame_bins)",
        "video_id, before_us",
    ),
)

# Assign a shot number to each deduplicated frame.
SHOT_FRAMES_CTES = f"""{TIMELINE_CTES}, {FRAME_FEATURE_CTES}, {_ADJACENT_FRAME_SCORES},
    shot_frames AS (
        SELECT video_id, ts_us,
               count(*) FILTER (round(similarity, 9) < 0.5)
                   OVER (PARTITION BY video_id ORDER BY ts_us) AS shot_no
        FROM kept LEFT JOIN steps USING (video_id, ts_us))"""

SHOTS = f"""
    WITH RECURSIVE {SHOT_FRAMES_CTES}
    SELECT video_id, shot_no, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us,
           count(*) AS n_frames
    FROM shot_frames GROUP BY ALL"""

STATIC_INTERVALS = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}
    SELECT video_id, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us, count(*) AS n_frames,
           NOT contains(cells, '0') AS blank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ts_us)
                  - row_number() OVER (PARTITION BY video_id, cells ORDER BY ts_us) AS run
        FROM frame_hashes)
    GROUP BY video_id, cells, run HAVING last_ts_us - first_ts_us >= 3000000"""
