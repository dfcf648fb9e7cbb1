"""Test that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from framelake.plans import (
    copies,
    copies_sql,
    cutting,
    cutting_sql,
    fingerprints,
    fingerprints_sql,
    learning,
    learning_sql,
    pictures,
    pictures_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    timeline,
    timeline_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_same_rows, run_sql, write_library

SQL_BY_JOB = {
    search.search_videos: search_sql.BEST_MATCHES,
    search.score_frames: search_sql.SAMPLE_SCORES,
    search.best_per_slot: search_sql.BEST_PER_SLOT,
    search.best_per_video: search_sql.BEST_SLOTS,
    search.top_videos: search_sql.TOP_VIDEOS,
    search.find_appearances: search_sql.APPEARANCES,
    search.search_every_frame: search_sql.BEST_OF_ALL_FRAMES,
    search.search_in_clips: search_sql.BEST_IN_CLIPS,
    search.search_videos_by_hash: search_sql.NEAREST_BY_HASH,
    search.search_by_colour_and_hash: search_sql.NEAREST_OF_SHORTLIST,
    search.search_images_by_colour: search_sql.TOP_IMAGES,
    search.build_frame_index: search_sql.FRAME_INDEX,
    search.search_frame_index: search_sql.BEST_MATCHES,
    cutting.segment_videos: cutting_sql.SILENT_SEGMENTS,
    cutting.segment_with_audio: cutting_sql.SEGMENTS_WITH_AUDIO,
    cutting.extract_clips: cutting_sql.REQUESTED_CLIPS,
    cutting.export_frames: cutting_sql.EXPORTED_FRAMES,
    cutting.shot_keyframes: cutting_sql.KEY_FRAMES,
    cutting.storyboards: cutting_sql.STORYBOARDS,
    cutting.clip_best_matches: cutting_sql.MATCH_PREVIEWS,
    uploads.scan_videos: uploads_sql.VIDEO_CATALOGUE,
    uploads.scan_frames: uploads_sql.DECODED_FRAMES,
    uploads.scan_av: uploads_sql.DECODED_FRAMES_AND_AUDIO,
    uploads.search_video_files: uploads_sql.BEST_MOMENTS,
    uploads.segment_video_files: uploads_sql.SILENT_SEGMENTS,
    uploads.extract_file_clips: uploads_sql.CLIPS,
    uploads.extract_requested_file_clips: uploads_sql.REQUESTED_CLIPS,
    uploads.remove_watched_footage: uploads_sql.REMAINING_FOOTAGE,
    uploads.locate_uploaded_footage: uploads_sql.LONGEST_PASSAGES,
    uploads.export_file_frames: uploads_sql.EXPORTED_FRAMES,
    fingerprints.fingerprint_images: fingerprints_sql.IMAGE_HASHES,
    fingerprints.compare_images: fingerprints_sql.PAIR_SIMILARITIES,
    fingerprints.import_fingerprints: fingerprints_sql.IMPORTED_HASHES,
    fingerprints.audit_fingerprints: fingerprints_sql.HASH_AUDIT,
    fingerprints.export_fingerprints: fingerprints_sql.EXPORTED_HASHES,
    fingerprints.compare_fingerprints: fingerprints_sql.QUERY_DISTANCES,
    fingerprints.match_fingerprints: fingerprints_sql.IDENTICAL_HASHES,
    fingerprints.trace_stills: fingerprints_sql.STILL_SOURCES,
    fingerprints.approx_recurring_pictures: fingerprints_sql.RECURRING_PICTURES,
    pictures.hsv_planes: pictures_sql.HSV_PLANES,
    pictures.hs_histogram: pictures_sql.HISTOGRAMS,
    pictures.normalize_histogram: pictures_sql.NORMALIZED_HISTOGRAMS,
    pictures.video_histograms: pictures_sql.VIDEO_HISTOGRAMS,
    pictures.resize_images: pictures_sql.THUMBNAILS,
    pictures.grayscale_images: pictures_sql.GRAY_IMAGES,
    pictures.binarize_images: pictures_sql.BRIGHTNESS_MASKS,
    timeline.validate_frames: timeline_sql.FRAME_STATUSES,
    timeline.audit_timelines: timeline_sql.TIMELINE_AUDIT,
    timeline.time_slots: timeline_sql.TIME_SLOTS,
    timeline.sample_frames: timeline_sql.SAMPLED_FRAMES,
    timeline.time_range: timeline_sql.FRAMES_IN_RANGE,
    timeline.assign_ranges: timeline_sql.REQUESTED_FRAMES,
    timeline.merge_clip_requests: timeline_sql.MERGED_REQUESTS,
    timeline.detect_shots: timeline_sql.SHOTS,
    timeline.static_stretches: timeline_sql.STATIC_INTERVALS,
    copies.near_duplicate_images: copies_sql.NEAR_DUPLICATES,
    copies.duplicate_image_groups: copies_sql.IMAGE_GROUPS,
    copies.screen_images: copies_sql.SCREENED_IMAGES,
    copies.duplicate_videos: copies_sql.VIDEO_DUPLICATES,
    copies.align_duplicate_videos: copies_sql.VIDEO_OFFSETS,
    copies.video_families: copies_sql.VIDEO_FAMILIES,
    learning.calibrate_match_threshold: learning_sql.THRESHOLD_CURVE,
    streams.stream_ingest_frames: streams_sql.HOURLY_FRAME_COUNTS,
    streams.stream_search_videos: streams_sql.RUNNING_MATCHES,
    streams.stream_match_alerts: streams_sql.ALERTS,
    streams.stream_appearances: streams_sql.APPEARANCE_LOG,
    streams.stream_clip_requests: streams_sql.REQUEST_OUTCOMES,
    streams.stream_segment_files: streams_sql.SEGMENTED_UPLOADS,
    streams.sync_video_catalog: streams_sql.CURRENT_UPLOADS,
    streams.stream_hash_upserts: streams_sql.CURRENT_ASSET_HASHES,
    streams.refresh_fingerprint_index: streams_sql.REFRESHED_INDEX,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, mixed_library):
    """Run the selected jobs concurrently, since query planning dominates small job runtimes."""

    def run_with_reference(job):
        return job(spark, mixed_library).toArrow(), run_sql(
            SQL_BY_JOB[job], mixed_library
        )

    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_with_reference, job)
        for job in (test.callspec.params["job"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(outcomes, job):
    actual, expected = outcomes[job].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        search.search_videos,
        cutting.segment_videos,
        uploads.scan_av,
        copies.duplicate_image_groups,
        learning.calibrate_match_threshold,
        streams.stream_ingest_frames,
    ],
)
def test_job_handles_empty_library(spark, tmp_path, job):
    library = write_library(tmp_path)
    assert_same_rows(job(spark, library), run_sql(SQL_BY_JOB[job], library))
