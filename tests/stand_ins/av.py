"""A fake of the PyAV APIs that the library uses, for environments without PyAV.

Its files contain pickled synthetic frames. It exercises the library's own seeking, sampling
and trimming logic, but does not cover real codecs.
"""

import pickle
from contextlib import contextmanager
from fractions import Fraction
from types import SimpleNamespace

_KEY_FRAME_SECONDS = 4


class FFmpegError(Exception):
    pass


class AudioFrame(SimpleNamespace):
    @classmethod
    def from_ndarray(cls, array, format, layout):
        return cls(array=array)


class VideoFrame(SimpleNamespace):
    @classmethod
    def from_ndarray(cls, array, format):
        return cls(array=array, height=array.shape[0], width=array.shape[1])

    def to_ndarray(self, format):
        return self.array


class _Encoder(SimpleNamespace):
    def encode(self, frame):
        return [] if frame is None else [frame]


class _Output:
    def __init__(self):
        self.encoders, self.frames = [], []

    def add_stream(self, codec_name, rate):
        self.encoders.append(_Encoder(name=codec_name, sample_rate=rate, bit_rate=None))
        return self.encoders[-1]

    def mux(self, packets):
        self.frames += packets


class _Input:
    start_time = 0
    format = SimpleNamespace(name="mov,mp4")

    def __init__(self, output: _Output):
        self.streams = SimpleNamespace(video=[], audio=[])
        for codec in output.encoders:
            stream_type = "video" if hasattr(codec, "width") else "audio"
            codec.layout = SimpleNamespace(name="mono", channels=["FC"])
            stream = SimpleNamespace(
                type=stream_type, codec_context=codec, average_rate=codec.sample_rate
            )
            getattr(self.streams, stream_type).append(stream)
        self._frames, self._from = output.frames, 0
        n_video_frames = sum(isinstance(frame, VideoFrame) for frame in self._frames)
        self.duration = int(
            n_video_frames * 1_000_000 / Fraction(self.streams.video[0].average_rate)
        )

    def seek(self, offset):
        self._from = offset // 1_000_000 // _KEY_FRAME_SECONDS * _KEY_FRAME_SECONDS

    def decode(self, *streams):
        frame_types = tuple(
            VideoFrame if stream.type == "video" else AudioFrame for stream in streams
        )
        return (
            f
            for f in self._frames
            if isinstance(f, frame_types) and f.pts * f.time_base >= self._from
        )


@contextmanager
def open(file, mode, format=None, options=None):
    if mode == "w":
        yield (output := _Output())
        file.write(pickle.dumps(output))
        return
    content = file.read()
    if not content.startswith(pickle.PROTO):
        raise FFmpegError("invalid data")
    yield _Input(pickle.loads(content))
