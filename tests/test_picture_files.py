"""Test PNG and JPEG reading and writing against standards-compliant reference codecs."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from framelake.functions import names
from framelake.plans import fingerprints_sql, folders, streams, uploads
from framelake.sinks.stills import write_stills
from framelake.sources import image_files
from framelake.storage.files import write_bytes
from framelake.storage.runs import get_latest_run
from tests.awkward_library import make_scene
from tests.picture_files import decode, decode_png, encode_gray_line, encode_png
from tests.support import (
    image,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    table,
    write_library,
)


@pytest.fixture(scope="module")
def decoded(mixed_library) -> dict[int, tuple]:
    files = read_table_rows(mixed_library, "image_files")
    return {file["file_id"]: decode(file["file_bytes"]) for file in files}


@pytest.fixture(scope="module")
def hashes_of(tmp_path_factory):
    def compute_hashes_with_sql(image_rows) -> dict[int, str]:
        library = write_library(tmp_path_factory.mktemp("pictures"), images=image_rows)
        return dict(
            collect_sorted_rows(run_sql(fingerprints_sql.IMAGE_HASHES, library))
        )

    return compute_hashes_with_sql


def get_images_by_format(decoded: dict, file_format: str) -> list[tuple]:
    return [
        (file_id, image(pixels))
        for file_id, (fmt, pixels) in decoded.items()
        if fmt == file_format
    ]


def test_uploads_are_decoded_by_content(spark, mixed_library, decoded, tmp_path):
    def get_expected_metadata(file_format, pixels):
        if pixels is None:
            return file_format, None, None, None, None
        height, width, channels = pixels.shape
        checksum = (
            hashlib.md5(pixels.tobytes()).hexdigest() if file_format == "png" else None
        )
        return file_format, width, height, channels, checksum

    result_df = uploads.scan_images(spark, mixed_library, tmp_path)
    assert collect_sorted_rows(result_df) == sorted(
        (n, *get_expected_metadata(*file)) for n, file in decoded.items()
    )
    unreadable_ids = collect_sorted_rows(
        get_latest_run(spark, tmp_path).read("unreadable"), "file_id"
    )
    assert unreadable_ids == sorted(
        (n,) for n, (_, pixels) in decoded.items() if pixels is None
    )


@pytest.mark.parametrize(
    ("job", "file_format", "tolerance", "share"),
    [
        (uploads.compare_png_files, "png", 0, 1),
        (uploads.compare_jpeg_files, "jpeg", 4 / 256, 0.95),
    ],
)
def test_files_are_compared_with_each_query(
    spark, mixed_library, decoded, hashes_of, job, file_format, tolerance, share
):
    query_hashes = hashes_of(
        [tuple(row.values()) for row in read_table_rows(mixed_library, "query_images")]
    )
    expected = {
        (file_id, query_id): 1
        - (int(file_hash, 16) ^ int(query_hash, 16)).bit_count() / 256
        for file_id, file_hash in hashes_of(
            get_images_by_format(decoded, file_format)
        ).items()
        for query_id, query_hash in query_hashes.items()
    }
    actual = collect_sorted_rows(job(spark, mixed_library))
    assert [row[:2] for row in actual] == sorted(expected)
    assert (
        np.mean([abs(row[2] - expected[row[:2]]) <= tolerance for row in actual])
        >= share
    )


def test_streamed_uploads_reference_matching_library_image_and_first_upload(
    spark, mixed_library, decoded, hashes_of
):
    upload_hashes = hashes_of(get_images_by_format(decoded, "png"))
    library_hashes = collect_sorted_rows(
        run_sql(fingerprints_sql.IMAGE_HASHES, mixed_library)
    )
    modified_times = {
        row["file_id"]: row["modified_at"]
        for row in read_table_rows(mixed_library, "image_files")
    }
    expected = [
        (
            file_id,
            hash_hex,
            min(
                (n for n, other_hash in library_hashes if other_hash == hash_hex),
                default=None,
            ),
            min(
                (modified_times[n], n)
                for n, other_hash in upload_hashes.items()
                if other_hash == hash_hex
            )[1],
        )
        for file_id, hash_hex in upload_hashes.items()
    ]
    assert (
        collect_sorted_rows(streams.stream_image_uploads(spark, mixed_library))
        == expected
    )


def test_stills_round_trip_through_image_folder(spark, sample_library, tmp_path):
    folder = tmp_path / "100% stills & é"
    pixel_arrays = [make_scene(channels, channels)[:3] for channels in (1, 3, 4)]
    frames_df = table(
        spark, "frames", [(7, 0, 0, n, image(p)) for n, p in enumerate(pixel_arrays)]
    )
    written_df = write_stills(
        names.with_path(frames_df, names.still_name(), str(folder), "video_id")
    )
    for (path,), pixels in zip(
        collect_sorted_rows(written_df, "path"), pixel_arrays, strict=True
    ):
        assert (decode_png(Path(path).read_bytes()) == pixels).all()

    # Add two deliberately malformed JPEGs: one truncated, one with trailing bytes.
    file_contents = (
        row["file_bytes"] for row in read_table_rows(sample_library, "image_files")
    )
    jpeg = next(
        content
        for content in file_contents
        if content and content.endswith(b"\xff\xd9")
    )
    (folder / "cut off.jpg").write_bytes(jpeg[:-9])
    (folder / "padded.png").write_bytes(jpeg + bytes(5))
    result_df = folders.decode_image_folder(spark, folder).select(
        "file_path", "file_format", "image.data"
    )
    *stills, truncated, padded = collect_sorted_rows(result_df)
    assert [data for *_, data in stills] == [
        image(pixels)["data"] for pixels in pixel_arrays
    ]
    assert (truncated[1], padded[1]) == ("unreadable", "jpeg")


def test_every_file_in_folder_is_decoded_or_rejected_with_reason(
    monkeypatch, spark, tmp_path
):
    monkeypatch.setattr(image_files, "GROUP_FILES", 2)
    folder = tmp_path / "in"
    png_bytes = encode_png([[[7]]])
    valid_paths = "a _DSC1.png _2024/x .b/c/d e/.f g/12:30 h[1]/i j/k+l%20* m/n o/1 o/2 o/3".split()
    contents = dict.fromkeys(valid_paths, png_bytes) | {
        "empty": b"",
        "gray/1": encode_gray_line([1, 0] * 4, 1),
        "gray/4": encode_gray_line([15, 1], 4),
        "deep/16": encode_gray_line([0xFF00, 0x00FF], 16),
    }
    for name, content in contents.items():
        write_bytes(f"{folder}/{name}", content)
    actual = folders.decode_image_folder(spark, folder, tmp_path / "out")
    actual = collect_sorted_rows(
        actual.select("file_path", "image.nchannels", "image.data")
    )
    expected = dict.fromkeys(valid_paths, (1, b"\7")) | dict.fromkeys(
        ["empty", "deep/16"], (None, None)
    )
    expected |= {"gray/1": (1, b"\xff\0" * 4), "gray/4": (1, b"\xff\x11")}
    assert actual == sorted(
        (f"{folder}/{name}", *fields) for name, fields in expected.items()
    )
    reasons = collect_sorted_rows(
        get_latest_run(spark, tmp_path / "out").read("unreadable"), "reason"
    )
    assert reasons == [("gray_of_16_bits",), ("not_a_whole_png_or_jpeg",)]


def test_each_upload_is_compared_with_previous_version(
    spark, mixed_library, decoded, hashes_of
):
    comparisons_df = uploads.compare_reuploaded_files(spark, mixed_library)
    rows_by_id = {row.file_id: row for row in comparisons_df.collect()}
    for file_id, hash_hex in hashes_of(get_images_by_format(decoded, "png")).items():
        bits = np.unpackbits(
            np.frombuffer(bytes.fromhex(hash_hex), np.uint8), bitorder="little"
        )
        grid = "".join("".join(map(str, line)) + "\n" for line in bits.reshape(16, 16))
        assert rows_by_id[file_id].hash_grid == grid

    latest_by_path = {}
    upload_rows = read_table_rows(mixed_library, "image_files")
    assert len(rows_by_id) == len(upload_rows)
    for upload in sorted(
        upload_rows, key=lambda row: (row["modified_at"], row["file_id"])
    ):
        row, previous = rows_by_id[upload["file_id"]], latest_by_path.get(
            upload["file_path"]
        )
        expected = (
            (previous.file_id, previous.file_format, None)
            if previous
            else (None, None, None)
        )
        if previous and previous.hash_grid and row.hash_grid:
            hamming_distance = sum(map(str.__ne__, row.hash_grid, previous.hash_grid))
            expected = *expected[:2], 1 - hamming_distance / 256
        assert row[1:3] == (upload["file_path"], decoded[row.file_id][0])
        assert row[4:] == expected
        latest_by_path[row.file_path] = row
