"""Shared CTEs that the ``*_sql`` modules use to build DuckDB reference queries.

The queries implement the definitions directly, per pixel and per pair. They are deliberately
unoptimized: sharing no optimizations with the Spark jobs makes them an independent check.
"""


def is_usable_sql(image_col: str = "image") -> str:
    """Build a predicate that validates an image's dimensions, channel count and data length."""
    return f"""coalesce(
        {image_col}.width >= 1 AND {image_col}.height >= 1 AND {image_col}.nchannels IN (1, 3, 4)
        AND octet_length({image_col}.data)
            = {image_col}.width::HUGEINT * {image_col}.height * {image_col}.nchannels, false)"""


def md5_agg(binary_expr: str, order_by: str) -> str:
    """Build an MD5 aggregate over binary values concatenated in order; null if there are none."""
    return f"md5(unhex(string_agg(hex({binary_expr}), '' ORDER BY {order_by})))"


def bytes_agg(byte_expr: str, order_by: str = "i") -> str:
    """Build an aggregate that concatenates byte values, in order, into one binary value."""
    return f"unhex(string_agg(printf('%02x', {byte_expr}), '' ORDER BY {order_by}))"


def hash_hex(bits_col: str = "cells") -> str:
    """Build an expression that packs a hash's 256-character bit string and hex-encodes it."""
    byte_expr = f"('0b' || reverse(substr({bits_col}, 8 * k + 1, 8)))::INT"
    return f"array_to_string([printf('%02x', {byte_expr}) FOR k IN range(32)], '')"


def pictures(prefix: str, key: str, source: str) -> str:
    """Build ``<prefix>_*`` image feature CTEs (pixels, HSV, bins, hashes, etc.) over ``source``."""

    def linearize_srgb(channel):
        normalized = f"({channel} / 255)"
        linear = f"if({normalized} <= 0.04045, {normalized} / 12.92, pow(({normalized} + 0.055) / 1.055, 2.4))"
        return f"round(65535 * {linear})::BIGINT"

    def extract_channel(index):
        return f"('0x' || substr(pixel, if(n = 1, 1, {2 * index + 1}), 2))::BIGINT"

    luminance = f"2225 * {linearize_srgb('r')} + 7169 * {linearize_srgb('g')} + 606 * {linearize_srgb('b')}"
    gray = f"({luminance} + 1285000) // 2570000"
    return f"""
    {prefix}_pixels AS (
        SELECT {key}, w, h, n, i, {extract_channel(0)} AS b, {extract_channel(1)} AS g, {extract_channel(2)} AS r,
               if(n = 4, ('0x' || right(pixel, 2))::BIGINT, 255) AS a
        FROM (
            SELECT {key}, image.width::BIGINT AS w, image.height::BIGINT AS h, image.nchannels AS n,
                   unnest(range(image.width * image.height)) AS i,
                   unnest(regexp_extract_all(hex(image.data), repeat('..', n))) AS pixel
            FROM {source} WHERE {is_usable_sql()})),
    {prefix}_hsv AS (
        SELECT {key}, i, greatest(b, g, r) AS v, v - least(b, g, r) AS d,
               CASE WHEN v = r THEN g - b WHEN v = g THEN b - r + 2 * d ELSE r - g + 4 * d END AS p,
               if(v = 0, 0, floor((d * round(1044480 / v) + 2048) / 4096))::INT AS sat,
               (if(d = 0, 0, floor((p * round(122880 / d) + 2048) / 4096))::INT + 180) % 180 AS hue
        FROM {prefix}_pixels),
    {prefix}_bins AS (
        SELECT {key}, hue * 50 // 180 * 60 + sat * 60 // 256 AS bin, count(*) AS n
        FROM {prefix}_hsv GROUP BY ALL),
    {prefix}_opaque AS (
        SELECT {key}, w, h, n, i,
               (b * a + 127) // 255 AS b, (g * a + 127) // 255 AS g, (r * a + 127) // 255 AS r
        FROM {prefix}_pixels),
    {prefix}_grays AS (SELECT {key}, w, h, i, if(n = 1, b, {gray}) AS gray FROM {prefix}_opaque),
    {prefix}_overlaps AS (
        SELECT {key}, w * h AS area, 16 * ty + tx AS i, b, g, r,
               (least(16 * (x + 1), w * (tx + 1)) - greatest(16 * x, w * tx))
               * (least(16 * (y + 1), h * (ty + 1)) - greatest(16 * y, h * ty)) AS weight
        FROM (
            SELECT *, i // w AS y,
                   unnest(range(16 * (i // w) // h, (16 * (i // w) + 15) // h + 1)) AS ty
            FROM (
                SELECT *, i % w AS x,
                       unnest(range(16 * (i % w) // w, (16 * (i % w) + 15) // w + 1)) AS tx
                FROM {prefix}_opaque))),
    {prefix}_thumbnails AS (
        SELECT {key}, i,
               ((2 * sum(weight * b) + area) // (2 * area))::INT AS b,
               ((2 * sum(weight * g) + area) // (2 * area))::INT AS g,
               ((2 * sum(weight * r) + area) // (2 * area))::INT AS r
        FROM {prefix}_overlaps GROUP BY {key}, i, area),
    {prefix}_hashes AS (
        SELECT {key}, string_agg((gray >= (total + 128) // 256)::INT, '' ORDER BY i) AS cells
        FROM (
            SELECT *, sum(gray) OVER (PARTITION BY {key}) AS total
            FROM (SELECT {key}, i, {gray} AS gray FROM {prefix}_thumbnails))
        GROUP BY ALL)"""


def colour_scores(
    name: str, pairs_sql: str, left: str, left_key: str, right: str, right_key: str
) -> str:
    """Build the CTE ``name``, which adds histogram correlation to each pair as ``similarity``."""
    pair_keys = ", ".join(dict.fromkeys(f"{left_key}, {right_key}".split(", ")))
    moments = "sum(n) AS total, 3000 * sum(n::HUGEINT * n) - sum(n) * sum(n) AS spread"
    return f"""
    {name}_pairs AS ({pairs_sql}),
    {name}_products AS (
        SELECT {pair_keys}, sum(l.n::HUGEINT * r.n) AS product
        FROM {name}_pairs JOIN {left} l USING ({left_key}) JOIN {right} r USING ({right_key}, bin)
        GROUP BY ALL),
    {name} AS (
        SELECT p.*,
               if(l.spread = 0 OR r.spread = 0, 1,
                  (3000 * coalesce(product, 0) - l.total * r.total)::DOUBLE
                  / sqrt(l.spread::DOUBLE * r.spread::DOUBLE)) AS similarity
        FROM {name}_pairs p
        JOIN (SELECT {left_key}, {moments} FROM {left} GROUP BY ALL) l USING ({left_key})
        JOIN (SELECT {right_key}, {moments} FROM {right} GROUP BY ALL) r USING ({right_key})
        LEFT JOIN {name}_products USING ({pair_keys}))"""


# Deduplicated valid frames, time slots, samples, valid requests and the frames in each request.
TIMELINE_CTES = f"""
    showable AS (SELECT DISTINCT * FROM frames WHERE ts_us >= 0 AND {is_usable_sql()}),
    kept AS (
        SELECT *, lag(ts_us) OVER (PARTITION BY video_id ORDER BY ts_us) AS before_us
        FROM (
            FROM showable
            QUALIFY row_number() OVER (PARTITION BY video_id, ts_us ORDER BY frame_no) = 1)),
    slots AS (
        SELECT video_id, file_path, duration_us, unnest(range(0, duration_us, 30000000)) AS start_us
        FROM videos WHERE duration_us > 0),
    slotted AS (
        SELECT video_id, start_us, ts_us FROM slots JOIN kept USING (video_id)
        WHERE ts_us >= start_us AND ts_us < start_us + 30000000),
    samples AS (
        SELECT video_id, start_us, min(ts_us) AS ts_us, 0 AS sample_no FROM slotted GROUP BY ALL
        UNION ALL
        SELECT video_id, start_us, min(later.ts_us), sample_no + 1
        FROM samples JOIN slotted later USING (video_id, start_us)
        WHERE later.ts_us >= samples.ts_us + 1000000 GROUP BY ALL),
    requests AS (
        SELECT DISTINCT clip_id, video_id, start_us, end_us FROM clip_requests
        WHERE video_id IN (SELECT video_id FROM videos) AND start_us < end_us),
    requested AS (
        FROM requests JOIN kept USING (video_id)
        WHERE ts_us >= start_us AND (before_us IS NULL OR before_us < end_us))"""

FRAME_FEATURE_CTES = pictures("frame", "video_id, ts_us", "kept")
IMAGE_FEATURE_CTES = pictures("image", "image_id", "images")
QUERY_FEATURE_CTES = pictures("query", "query_id", "query_images")

_FRAME_SCORES = colour_scores(
    "frame_scores",
    "SELECT query_id, video_id, ts_us FROM queries, kept",
    *("frame_bins", "video_id, ts_us"),
    *("query_bins", "query_id"),
)

# Colour scores for deduplicated and sampled frames, and the best sample per query and video.
SEARCH_CTES = f"""{TIMELINE_CTES}, {FRAME_FEATURE_CTES}, {QUERY_FEATURE_CTES},
    queries AS (SELECT query_id FROM query_images WHERE {is_usable_sql()}),
    {_FRAME_SCORES},
    sample_scores AS (FROM frame_scores JOIN samples USING (video_id, ts_us)),
    matches AS (
        SELECT query_id, video_id, coalesce(ts_us, 0) AS ts_us,
               coalesce(similarity, 0) AS similarity
        FROM (SELECT query_id, video_id FROM queries, videos WHERE duration_us > 0)
        LEFT JOIN (
            FROM sample_scores WHERE round(similarity, 9) > 0
            QUALIFY row_number() OVER (
                PARTITION BY query_id, video_id ORDER BY round(similarity, 9) DESC, ts_us) = 1
        ) USING (query_id, video_id))"""

# Valid stored hashes, normalized to 256-character bit strings in ``cells``.
ACCEPTED_HASHES_CTE = r"""
    accepted AS (
        SELECT DISTINCT hash_id, asset_id, stored_at,
               CASE WHEN hash_bits IS NOT NULL THEN 'bits'
                    WHEN hash_text IS NOT NULL THEN 'text' ELSE 'packed' END AS encoding,
               CASE encoding
                   WHEN 'bits' THEN array_to_string(
                       [if(cell IN (0, 1), cell::VARCHAR, '?') FOR cell IN hash_bits], '')
                   WHEN 'text' THEN regexp_replace(hash_text, '[ \t\n\x0B\f\r]', '', 'g')
                   ELSE array_to_string(
                       [reverse(lpad(bin(('0x' || byte)::INT), 8, '0'))
                        FOR byte IN regexp_extract_all(hex(hash_packed), '..')], '')
               END AS cells
        FROM stored_hashes WHERE regexp_full_match(cells, '[01]{256}'))"""

# Video and audio frames for each valid request, in the columns ``pixels`` and ``sound``.
CLIP_ROWS_CTES = """
    clip_candidates AS (
        SELECT *, row_number() OVER (PARTITION BY clip_id ORDER BY seq, is_audio, ts_us) AS place
        FROM requests JOIN (
            SELECT video_id, seq, ts_us, false AS is_audio, image.data AS pixels, NULL AS sound
            FROM kept
            UNION ALL
            SELECT DISTINCT video_id, seq, ts_us, true, NULL, a.samples FROM audio_frames a
            WHERE a.samples IS NOT NULL AND ts_us >= 0
        ) USING (video_id)
        WHERE ts_us >= start_us),
    clip_rows AS (
        FROM clip_candidates
        QUALIFY place <= coalesce(
            min(place) FILTER (ts_us >= end_us) OVER (PARTITION BY clip_id), place))"""


def _header_setting_sql(key: str, sql_type: str) -> str:
    json_types = "('VARCHAR')" if sql_type == "VARCHAR" else "('BIGINT', 'UBIGINT')"
    value = f"try_cast(header ->> '$.{key}' AS {sql_type})"
    return f"if(json_type(header, '$.{key}') IN {json_types}, {value}, NULL)"


# Uploaded videos with their status, decoded frames and audio, and the frames in each segment.
UPLOADS_CTES = f"""
    uploads AS (
        SELECT *, {_header_setting_sql("width", "INT")} AS width, {_header_setting_sql("height", "INT")} AS height,
               {_header_setting_sql("frame_us", "INT")}::BIGINT AS frame_us,
               CASE WHEN NOT coalesce(width > 0 AND height > 0 AND frame_us > 0, false)
                        THEN 'bad_header'
                    WHEN pictures IS NULL THEN 'no_pictures' ELSE 'ok' END AS status
        FROM (SELECT *, if(json_valid(header_json), header_json, NULL) AS header FROM video_files)),
    readable AS (
        SELECT *, regexp_extract(file_path, '[^/]*$') AS name, 3::HUGEINT * width * height AS size,
               (octet_length(pictures) // size)::BIGINT AS n_frames,
               n_frames * frame_us AS duration_us,
               {_header_setting_sql("format", "VARCHAR")} AS file_format,
               {_header_setting_sql("video_codec", "VARCHAR")} AS video_codec,
               {_header_setting_sql("video_bitrate", "BIGINT")} AS video_bitrate,
               {_header_setting_sql("audio_channels", "INT")} AS audio_channels,
               {_header_setting_sql("sample_rate", "INT")} AS sample_rate,
               {_header_setting_sql("audio_codec", "VARCHAR")} AS audio_codec,
               {_header_setting_sql("audio_bitrate", "BIGINT")} AS audio_bitrate
        FROM uploads WHERE status = 'ok'),
    file_frames AS (
        SELECT file_id, name, width, height, frame_us, frame_no, frame_no * frame_us AS ts_us,
               pictures[(frame_no * size + 1)::BIGINT : ((frame_no + 1) * size)::BIGINT] AS pixels,
               if(audio_channels > 0 AND sample_rate > 0, 2 * audio_channels::BIGINT, NULL) AS unit,
               coalesce(octet_length(sound), 0) // unit AS n_units,
               least(ts_us::HUGEINT * sample_rate // 1000000, n_units)::BIGINT AS played,
               least((ts_us + frame_us)::HUGEINT * sample_rate // 1000000, n_units)::BIGINT AS due,
               if(played < due, sound[unit * played + 1 : unit * due], NULL) AS piece
        FROM (SELECT *, unnest(range(n_frames)) AS frame_no FROM readable)),
    file_slots AS (
        SELECT file_id, unnest(range(0, duration_us, 30000000)) AS start_us FROM readable),
    file_segments AS (
        FROM file_slots JOIN file_frames USING (file_id)
        WHERE ts_us >= start_us AND ts_us - frame_us < start_us + 30000000)"""
