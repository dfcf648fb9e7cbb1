"""DuckDB SQL equivalents of the jobs in ``plans.pictures``."""

from framelake.plans.shared_sql import (
    FRAME_FEATURE_CTES,
    IMAGE_FEATURE_CTES,
    TIMELINE_CTES,
    bytes_agg,
)

HSV_PLANES = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT image_id, {bytes_agg("hue")} AS h_plane, {bytes_agg("sat")} AS s_plane,
           {bytes_agg("v")} AS v_plane
    FROM image_hsv GROUP BY ALL"""

HISTOGRAMS = f"WITH {IMAGE_FEATURE_CTES} SELECT image_id, bin, n FROM image_bins"

NORMALIZED_HISTOGRAMS = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT image_id, bin, n, if(high = low, 0, (n - low) / (high - low)) AS weight
    FROM image_bins JOIN (
        SELECT image_id, if(count(*) < 3000, 0, min(n)) AS low, max(n) AS high
        FROM image_bins GROUP BY ALL) USING (image_id)"""

VIDEO_HISTOGRAMS = f"""
    WITH RECURSIVE {TIMELINE_CTES}, {FRAME_FEATURE_CTES}
    SELECT *, n / sum(n) OVER (PARTITION BY video_id) AS share
    FROM (
        SELECT video_id, bin, sum(n)::BIGINT AS n
        FROM samples JOIN frame_bins USING (video_id, ts_us) GROUP BY ALL)"""

THUMBNAILS = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT image_id, unhex(string_agg(printf('%02x%02x%02x', b, g, r), '' ORDER BY i)) AS pixels
    FROM image_thumbnails GROUP BY ALL"""

GRAY_IMAGES = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT image_id, w::INT AS width, h::INT AS height, {bytes_agg("gray")} AS pixels
    FROM image_grays GROUP BY ALL"""

BRIGHTNESS_MASKS = f"""
    WITH {IMAGE_FEATURE_CTES}
    SELECT image_id, mean_gray, count(*) FILTER (gray >= mean_gray) AS n_ones,
           {bytes_agg("(gray >= mean_gray)::INT")} AS cells
    FROM image_grays JOIN (
        SELECT image_id, floor(sum(gray) / count(*) + 0.5)::INT AS mean_gray
        FROM image_grays GROUP BY ALL) USING (image_id)
    GROUP BY ALL"""
