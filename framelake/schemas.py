"""Schema definitions for the library's tables.

Columns named ``*_us`` are microseconds of media time within a video; ``timestamp`` columns are
wall-clock times. Image data is unsigned bytes in top-down, row-major order, as gray, BGR or BGRA.
"""

IMAGE_SCHEMA = "struct<origin: string, height: int, width: int, nchannels: int, mode: int, data: binary>"

# The ``mode`` of Spark's image schema for three 8-bit channels.
BGR_MODE = 16

TABLE_SCHEMAS = {
    "videos": """
        video_id bigint, file_path string, duration_us bigint, width int, height int,
        frame_rate double, file_format string, video_codec string, video_bitrate bigint,
        audio_channels int, sample_rate int, audio_codec string, audio_bitrate bigint,
        added_at timestamp""",
    "frames": f"""
        video_id bigint, frame_no bigint, seq bigint, ts_us bigint, image {IMAGE_SCHEMA},
        decoded_at timestamp""",
    "audio_frames": """
        video_id bigint, seq bigint, ts_us bigint, samples binary, decoded_at timestamp""",
    "video_files": """
        file_id bigint, file_path string, modified_at timestamp, header_json string,
        pictures binary, sound binary""",
    "clip_requests": """
        clip_id bigint, video_id bigint, start_us bigint, end_us bigint, requested_at timestamp""",
    "file_clip_requests": """
        clip_id bigint, file_id bigint, start_us bigint, end_us bigint, requested_at timestamp""",
    "cut_labels": "label_id bigint, video_id bigint, frame_no bigint, is_cut boolean",
    "images": f"image_id bigint, image {IMAGE_SCHEMA}, scene_label string, added_at timestamp",
    "image_changes": f"""
        change_id bigint, image_id bigint, change_kind string, changed_at timestamp,
        image {IMAGE_SCHEMA}""",
    "image_files": "file_id bigint, file_path string, modified_at timestamp, file_bytes binary",
    "query_images": f"query_id bigint, image {IMAGE_SCHEMA}",
    "image_pairs": "pair_id bigint, left_id bigint, right_id bigint, same_picture boolean",
    "stored_hashes": """
        hash_id bigint, asset_id bigint, hash_bits array<tinyint>, hash_text string,
        hash_packed binary, stored_at timestamp""",
}
