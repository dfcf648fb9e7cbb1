"""A small test library in which almost every row is invalid or an edge case.

All data is synthetic, including the corrupted headers, hashes and files.
"""

import json

import numpy as np

from tests.picture_files import encode_png
from tests.support import (
    BLACK,
    RED,
    MICROS_PER_SECOND,
    WHITE,
    make_solid_image,
    image,
    make_timestamp,
)

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

INVALID_IMAGES = [
    None,
    {},
    {"height": -1, "width": -1, "nchannels": 1, "data": b"x"},
    {"height": 0, "width": 2, "nchannels": 3, "data": b""},
    {"height": 1, "width": 1, "nchannels": 2, "data": b"xy"},
    {"height": 2, "width": 2, "nchannels": 3, "data": b"short"},
    {"height": 1, "width": 1, "nchannels": 3, "data": None},
    {"height": 2**31 - 1, "width": 2**31 - 1, "nchannels": 4, "data": b"1234"},
]

PATHS = [
    "/in/take.mp4",
    "/in/100% raw & uncut.v2.mov",
    "/in.box/no extension",
    "/in/folder/",
    "/in/..",
    "/in/.hidden",
    "c:\\in\\fête 海辺?*.mp4",
    "/in/" + "é" * 300 + ".mp4",
]


def make_scene(seed: int, channels: int = 3) -> np.ndarray:
    """Return a 4x4 image whose colours and layout are determined by ``seed``."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, (3, channels))[rng.integers(0, 3, (4, 4))]


def make_pan_cells(step: int) -> np.ndarray:
    """Return 256 boolean cells, flipping five more per step to simulate a slow camera pan."""
    return (np.random.default_rng(0).random(256) < 0.5) ^ (np.arange(256) < 5 * step)


def _cells_to_image(cells: np.ndarray, zoom: int = 1) -> dict:
    return image(np.kron(cells.reshape(16, 16) * 255, np.ones((zoom, zoom))))


def _make_videos_and_frames(rng) -> tuple[list, list]:
    def make_frames(timestamps, scene_seeds):
        return [
            (int(ts), image(make_scene(seed)))
            for ts, seed in zip(timestamps, scene_seeds)
        ]

    irregular_times = np.cumsum(
        rng.choice(
            [
                0,
                1,
                400_000,
                MICROS_PER_SECOND,
                3 * MICROS_PER_SECOND,
                3 * MICROS_PER_SECOND + 1,
            ],
            90,
        )
    )
    sparse_times = [
        5 * MICROS_PER_SECOND,
        100 * MICROS_PER_SECOND,
        101 * MICROS_PER_SECOND,
        10**15,
        LONG_MAX - 10**8,
    ]
    invalid_frames = [
        (None, make_solid_image(RED)),
        (-1, make_solid_image(RED)),
        *((30 * MICROS_PER_SECOND, invalid) for invalid in INVALID_IMAGES),
    ]
    mixed_images = [
        image(make_scene(1, 1)),
        image(make_scene(2, 4)),
        make_solid_image(BLACK),
        make_solid_image(WHITE),
        make_solid_image(RED, 7, 5),
    ]
    video_specs = {
        1: (
            100 * MICROS_PER_SECOND,
            make_frames(
                range(0, 100 * MICROS_PER_SECOND, 350_000), np.arange(286) // 23 % 5
            ),
        ),
        2: (
            60 * MICROS_PER_SECOND,
            make_frames(
                range(0, 95 * MICROS_PER_SECOND, MICROS_PER_SECOND), [1] * 70 + [2] * 25
            ),
        ),
        3: (
            60 * MICROS_PER_SECOND + 1,
            make_frames(rng.permutation(irregular_times), rng.integers(0, 3, 90)),
        ),
        4: (200 * MICROS_PER_SECOND, make_frames(sparse_times, [0, 1, 1, 1, 2])),
        5: (
            31 * MICROS_PER_SECOND,
            invalid_frames
            + [
                ((30 + 4 * n) * MICROS_PER_SECOND, img)
                for n, img in enumerate(mixed_images)
            ],
        ),
        6: (40 * MICROS_PER_SECOND, invalid_frames),
        7: (None, make_frames([0, 40 * MICROS_PER_SECOND], [1, 3])),
        8: (0, make_frames([0] * 5, range(5))),
        9: (-5, []),
        10: (45 * MICROS_PER_SECOND, []),
        LONG_MAX: (
            1,
            make_frames([0, 29 * MICROS_PER_SECOND, 70 * MICROS_PER_SECOND], [4, 1, 0]),
        ),
        -3: (130 * MICROS_PER_SECOND, make_frames([95 * MICROS_PER_SECOND], [2])),
    }
    # Each video is a trimmed copy of the previous one, and the last two are exact duplicates.
    for copy_index, offset in enumerate([0, 2, 4, 6, 8, 8]):
        video_frames = make_frames(
            range(0, 6 * MICROS_PER_SECOND, MICROS_PER_SECOND), range(100 + offset, 120)
        )
        video_specs[20 + copy_index] = (6 * MICROS_PER_SECOND, video_frames)
    videos = [
        {
            "video_id": video_id,
            "file_path": PATHS[index % len(PATHS)],
            "duration_us": duration,
            "frame_rate": [25.0, None, float("nan")][index % 3],
            "added_at": make_timestamp(-index // 2),
        }
        for index, (video_id, (duration, _)) in enumerate(video_specs.items())
    ]
    video_specs[99] = video_specs[21]
    frames = [
        (video_id, frame_no, 2 * frame_no, ts, img, make_timestamp(17 * frame_no))
        for video_id, (_, video_frames) in video_specs.items()
        for frame_no, (ts, img) in enumerate(
            video_frames, start=-2 if video_id == 8 else 0
        )
        if (video_id, frame_no) not in {(1, 7), (1, 86)}
    ]
    return videos, _duplicate_and_shuffle(frames, rng)


def _duplicate_and_shuffle(rows: list, rng) -> list:
    rows = rows + rows[::7] + rows[:1] * 3
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_audio_frames(rng) -> list:
    rows = []
    tracks = [
        (1, 175_000, 2 * MICROS_PER_SECOND),
        (2, 500_000, -MICROS_PER_SECOND),
        (10, MICROS_PER_SECOND, 0),
    ]
    for video_id, period, offset in tracks:
        for seq in range(0, 400, 3):
            ts = None if seq % 51 == 0 else seq * period + offset
            samples = [rng.bytes(4), rng.bytes(6), b"", None][seq % 4]
            rows.append((video_id, seq, ts, samples, make_timestamp()))
    rows.append((9, 0, 26 * MICROS_PER_SECOND, b"", make_timestamp()))
    return _duplicate_and_shuffle(rows, rng)


def _make_clip_requests(rng) -> list:
    bounds = [
        *(
            (25 * MICROS_PER_SECOND, 35 * MICROS_PER_SECOND),
            (25 * MICROS_PER_SECOND, 35 * MICROS_PER_SECOND),
            (35 * MICROS_PER_SECOND, 36 * MICROS_PER_SECOND),
        ),
        *(
            (40 * MICROS_PER_SECOND + 1, 40 * MICROS_PER_SECOND + 2),
            (40 * MICROS_PER_SECOND + 3, 40 * MICROS_PER_SECOND + 4),
        ),
        *(
            (-9, -2),
            (50 * MICROS_PER_SECOND, 130 * MICROS_PER_SECOND),
            (61 * MICROS_PER_SECOND, 62 * MICROS_PER_SECOND),
        ),
        *(
            (95 * MICROS_PER_SECOND, 96 * MICROS_PER_SECOND),
            (500 * MICROS_PER_SECOND, LONG_MAX),
        ),
        *((None, 1), (1, None), (5, 5), (9, 1)),
    ]
    ranges = [
        (video_id, *pair)
        for video_id in (1, 2, 3, 4, 5, 9, 10, 99, None)
        for pair in bounds
    ]
    ranges += [(video_id, LONG_MIN, LONG_MAX) for video_id in (3, 6, 7, 8, LONG_MAX)]
    rows = [
        (clip_id, *request, make_timestamp())
        for clip_id, request in enumerate(ranges, start=-1)
    ]
    return _duplicate_and_shuffle(rows, rng)


def _make_video_files(rng) -> list:
    def make_header(**overrides):
        return json.dumps({"width": 2, "height": 1, "frame_us": 700_000} | overrides)

    audio_fields = {
        "audio_channels": 2,
        "sample_rate": 3,
        "audio_codec": "pcm",
        "audio_bitrate": 2**40,
    }
    headers = [
        make_header(
            **audio_fields,
            format="raw",
            video_codec="bgr24",
            video_bitrate=9,
            tags={"width": "é"},
        ),
        make_header(**audio_fields, frame_us=MICROS_PER_SECOND),
        make_header(**audio_fields, frame_us=70 * MICROS_PER_SECOND),
        make_header(audio_channels=1, sample_rate=1, frame_us=400_000),
        make_header(audio_channels=2**31 - 1, sample_rate=2**31 - 1),
        make_header(audio_channels=-1, sample_rate=8),
        make_header(
            format=7,
            video_bitrate="9",
            audio_channels=1.0,
            sample_rate=True,
            audio_codec=[],
        ),
        make_header(width=2**31 - 1, height=2**31 - 1),
        *(
            make_header(width=invalid)
            for invalid in (0, -2, "2", 2.0, None, 2**31, 10**30)
        ),
        *(
            None,
            "",
            "7",
            make_header()[:-5],
            make_header() + " x",
            f"[{make_header()}]",
            make_header().upper(),
        ),
        make_header().replace('"', "'"),
    ]
    uploads = [(header, rng.bytes(6 * 95 + 4), rng.bytes(403)) for header in headers]
    uploads += [
        (headers[0], None, None),
        (headers[0], b"", b""),
        (headers[1], bytes(6 * 30), None),
    ]
    # These files mix query images and excerpts of library videos with unrelated scenes.
    scene_sequences = [
        [0, 50, 50, 0, 1, 51, 52, 53, 1, 54, 0, 1],
        [1] * 40 + [2] * 3,
        [60, *range(101, 113), 61, *range(100, 103)],
        [4] * 5 + [0] * 23 + [1] * 9 + [62],
    ]
    for scene_seeds in scene_sequences:
        frame_bytes = b"".join(image(make_scene(seed))["data"] for seed in scene_seeds)
        header = make_header(
            **audio_fields, width=4, height=4, frame_us=MICROS_PER_SECOND
        )
        uploads.append((header, frame_bytes, frame_bytes[:300]))
    return [
        (file_id, PATHS[file_id % len(PATHS)], make_timestamp(file_id % 3), *upload)
        for file_id, upload in enumerate(uploads, start=-1)
    ]


def _make_stored_hashes(rng) -> list:
    def to_bit_string(cells):
        return "".join(map(str, cells.astype(int)))

    valid_bits = to_bit_string(make_pan_cells(0))
    blank_cells = np.ones(256, bool)
    values = [
        *(
            (make_pan_cells(step).astype(int).tolist(), None, None)
            for step in (0, 1, 30)
        ),
        *(
            (None, to_bit_string(cells), None)
            for cells in (
                make_pan_cells(0),
                make_pan_cells(2),
                blank_cells,
                np.arange(256) > 2,
            )
        ),
        *(
            (None, None, np.packbits(make_pan_cells(step), bitorder="little").tobytes())
            for step in (0, 9)
        ),
        (None, " \t\v\f\r\n".join(valid_bits), b"ignored"),
        *(
            (None, invalid, bytes(32))
            for invalid in (
                "",
                valid_bits[1:] + "\n",
                valid_bits + "\xa0",
                valid_bits[1:] + "𝟙",
            )
        ),
        *(
            (invalid, valid_bits, None)
            for invalid in ([], [1] * 255 + [None], [1] * 255 + [2], [10] * 128)
        ),
        *((None, None, invalid) for invalid in (None, b"", bytes(31), bytes(256))),
    ]
    rows = [
        (n, n % 4 if n < 7 else n, *value, make_timestamp(n % 2))
        for n, value in enumerate(values)
    ]
    return _duplicate_and_shuffle(rows, rng)


def _make_image_files() -> list:
    valid_pngs = [
        encode_png(make_scene(n % 3, channels))
        for n, channels in enumerate([3, 1, 4, 3, 3, 3])
    ]
    valid_pngs += [
        encode_png(make_scene(1), palette=True),
        encode_png(np.zeros((1, 1, 3))),
    ]
    contents = [
        *valid_pngs,
        None,
        b"",
        b"not a picture",
        valid_pngs[0][:40],
        valid_pngs[0][:-12],
        b"\xff\xd8\xff",
    ]
    return [
        (file_id, PATHS[file_id % 3], make_timestamp(-(file_id // 2)), content)
        for file_id, content in enumerate(contents, start=-1)
    ]


def make_tables() -> dict[str, list]:
    rng = np.random.default_rng(1)
    videos, frames = _make_videos_and_frames(rng)
    scene_images = [
        image(make_scene(n % 4, channels))
        for n, channels in enumerate([3, 3, 4, 1, 3, 3])
    ]
    images = [
        *scene_images,
        *(
            _cells_to_image(make_pan_cells(step), zoom=1 + (step % 7 == 3))
            for step in [*range(20), 4, 10]
        ),
        *(make_solid_image(colour, 1, 1) for colour in (RED, BLACK, 77, (9, 9, 9, 0))),
        _cells_to_image(np.arange(256) > 4),
        image(rng.integers(0, 256, (23, 37, 4))),
        *INVALID_IMAGES,
    ]
    ids = [None, 999, *range(len(images))]
    pairs = [(ids[a], ids[b]) for a, b in rng.integers(0, len(ids), (80, 2))] + [
        (0, 0),
        (0, 4),
    ]
    change_types = ["put", "delete", "put", "PUT", "put", None, "put ", "put"]
    changes = [
        (
            n,
            n % 9 * 7,
            change_types[n % 8],
            make_timestamp(n % 3),
            images[n * 5 % len(images)],
        )
        for n in range(40)
    ]
    queries = [
        *scene_images[:4],
        scene_images[1],
        make_solid_image(WHITE),
        image(make_scene(555)),
        *INVALID_IMAGES[:3],
    ]
    return {
        "videos": videos,
        "frames": frames,
        "audio_frames": _make_audio_frames(rng),
        "clip_requests": _make_clip_requests(rng),
        "video_files": _make_video_files(rng),
        "cut_labels": [(n, 1, n, [n % 23 == 0, None][n % 11 == 3]) for n in range(300)],
        "images": [
            (n, img, [" Sea ", "sea", "", None, "ÉTÉ\t"][n % 5], make_timestamp())
            for n, img in enumerate(images)
        ],
        "image_changes": _duplicate_and_shuffle(changes, rng),
        "image_files": _make_image_files(),
        "image_pairs": [
            (n, *pair, [True, False, None][n % 3]) for n, pair in enumerate(pairs)
        ],
        "query_images": list(enumerate(queries)),
        "stored_hashes": _make_stored_hashes(rng),
        "file_clip_requests": _make_clip_requests(rng),
    }
