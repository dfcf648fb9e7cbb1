"""DuckDB SQL equivalent of the only job in ``plans.learning`` that needs no model."""

from framelake.plans.shared_sql import IMAGE_FEATURE_CTES

THRESHOLD_CURVE = f"""
    WITH {IMAGE_FEATURE_CTES},
    judged AS (
        SELECT same_picture, hamming(l.cells, r.cells) AS distance FROM image_pairs
        JOIN image_hashes l ON l.image_id = left_id JOIN image_hashes r ON r.image_id = right_id),
    curve AS (
        SELECT max_distance::INT AS max_distance,
               count(*) FILTER (same_picture AND distance <= max_distance) AS tp,
               count(*) FILTER (NOT same_picture AND distance <= max_distance) AS fp,
               count(*) FILTER (same_picture AND distance > max_distance) AS fn,
               if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
        FROM range(257) limits(max_distance) LEFT JOIN judged ON true GROUP BY limits.max_distance)
    SELECT *, row_number() OVER (ORDER BY f1 DESC, max_distance) = 1 AS best FROM curve"""
