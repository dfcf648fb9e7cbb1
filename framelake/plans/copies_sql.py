"""All-pairs DuckDB reference queries for the ``plans.copies`` jobs that SQL can express."""

from framelake.plans.shared_sql import (
    ACCEPTED_HASHES_CTE,
    FRAME_FEATURE_CTES,
    IMAGE_FEATURE_CTES,
    TIMELINE_CTES,
)

_IMAGE_EDGES_CTES = f"""{IMAGE_FEATURE_CTES},
    leaders AS (SELECT cells, min(image_id) AS id FROM image_hashes GROUP BY ALL),
    links AS (
        SELECT l.id AS left_id, r.id AS right_id, hamming(l.cells, r.cells)::INT AS distance
        FROM leaders l, leaders r WHERE distance <= 12)"""

NEAR_DUPLICATES = f"""
    WITH {_IMAGE_EDGES_CTES}
    FROM links WHERE left_id < right_id
    UNION ALL
    SELECT id, image_id, 0 FROM leaders JOIN image_hashes USING (cells) WHERE id < image_id"""

IMAGE_GROUPS = f"""
    WITH RECURSIVE {_IMAGE_EDGES_CTES},
    reach AS (
        SELECT id, id AS other FROM leaders
        UNION SELECT id, right_id FROM reach JOIN links ON other = left_id)
    SELECT image_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM image_hashes JOIN leaders USING (cells)
    JOIN (SELECT id, min(other) AS group_id FROM reach GROUP BY ALL) USING (id)"""

SCREENED_IMAGES = f"""
    WITH {IMAGE_FEATURE_CTES}, {ACCEPTED_HASHES_CTE},
    matches AS (
        SELECT image_id, hash_id, asset_id, hamming(i.cells, a.cells)::INT AS distance
        FROM image_hashes i, accepted a
        WHERE distance <= 12 AND contains(i.cells, '0') AND contains(a.cells, '0'))
    SELECT image_id, count(DISTINCT asset_id) OVER (PARTITION BY image_id) AS n_assets,
           hash_id, asset_id, distance
    FROM image_hashes LEFT JOIN matches USING (image_id)
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, hash_id) = 1"""

_VIDEO_DUPLICATES_CTES = f"""{TIMELINE_CTES}, {FRAME_FEATURE_CTES},
    members AS (
        SELECT video_id, cells, min(ts_us) AS ts_us, count(*) OVER (PARTITION BY video_id) AS size
        FROM frame_hashes WHERE contains(cells, '0') GROUP BY video_id, cells),
    shared AS (
        SELECT l.video_id AS left_id, r.video_id AS right_id, l.size + r.size AS n_both,
               r.ts_us - l.ts_us AS offset_us
        FROM members l JOIN members r USING (cells) WHERE left_id < right_id),
    copies AS (
        SELECT left_id, right_id, count(*) AS n_shared, n_shared / (n_both - n_shared) AS overlap
        FROM shared GROUP BY left_id, right_id, n_both HAVING overlap >= 0.5)"""

VIDEO_DUPLICATES = f"WITH RECURSIVE {_VIDEO_DUPLICATES_CTES} FROM copies"

VIDEO_OFFSETS = f"""
    WITH RECURSIVE {_VIDEO_DUPLICATES_CTES}
    SELECT left_id, right_id, offset_us, count(*) AS votes, n_shared
    FROM copies JOIN shared USING (left_id, right_id)
    GROUP BY left_id, right_id, offset_us, n_shared
    QUALIFY row_number() OVER (
        PARTITION BY left_id, right_id ORDER BY votes DESC, abs(offset_us), offset_us) = 1"""

VIDEO_FAMILIES = f"""
    WITH RECURSIVE {_VIDEO_DUPLICATES_CTES},
    links AS (
        SELECT unnest([left_id, right_id]) AS here, unnest([right_id, left_id]) AS there FROM copies
        WHERE left_id IN (SELECT video_id FROM videos)
          AND right_id IN (SELECT video_id FROM videos)),
    reach AS (
        SELECT video_id AS member, video_id FROM videos
        UNION SELECT member, there FROM reach JOIN links ON video_id = here),
    families AS (
        SELECT member AS video_id, first(video_id ORDER BY added_at, video_id) AS original_id,
               count(*) AS family_size
        FROM reach JOIN videos USING (video_id) GROUP BY member),
    walks AS (
        SELECT video_id, original_id, family_size, 0 AS hops FROM families
        WHERE video_id = original_id
        UNION SELECT there, original_id, family_size, hops + 1
        FROM walks JOIN links ON video_id = here WHERE hops < family_size)
    SELECT video_id, original_id, family_size, min(hops) AS hops FROM walks GROUP BY ALL"""
