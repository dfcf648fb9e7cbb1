"""Read uncompressed videos on disk, which are seekable by byte offset.

The video at ``<path>`` consists of up to three files: contiguous BGR frames in ``<path>`` itself,
settings as a JSON object in ``<path>.header.json``, and interleaved 16-bit PCM audio in
``<path>.sound.pcm``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelake.storage import files

HEADER_SUFFIX = ".header.json"
SOUND_SUFFIX = ".sound.pcm"

# Maximum bytes that a task reads or passes to Spark at a time, unless a single frame is larger.
CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class RawVideo:
    """The byte layout of a catalogued video's frame and audio files."""

    path: str
    width: int
    height: int
    frame_us: int
    audio_channels: int | None
    sample_rate: int | None
    sound_size: int | None

    @classmethod
    def column(cls) -> Column:
        """Return a ``video`` struct of the catalogue columns that make up a ``RawVideo``."""
        return F.struct(*(field.name for field in fields(cls))).alias("video")

    @property
    def picture_size(self) -> int:
        """The size of one frame in bytes."""
        return self.width * self.height * 3

    def sound_offset(self, frame_no: int) -> int:
        """Return the byte offset of a frame's audio, capped at the end of the last full sample."""
        channels = self.audio_channels or 0
        sample_rate = self.sample_rate or 0
        if channels <= 0 or sample_rate <= 0:
            return 0
        sample_size = 2 * channels
        sample_index = frame_no * self.frame_us * sample_rate // 1_000_000
        return sample_size * min(sample_index, (self.sound_size or 0) // sample_size)

    def pictures(self, frame_nos: range) -> Iterator[bytes]:
        """Yield the bytes of each requested frame without reading the frames in between."""
        with files.open_input(self.path) as stream:
            for frame_no in frame_nos:
                yield stream.read_at(self.picture_size, frame_no * self.picture_size)

    def sounds(self, frame_nos: range) -> Iterator[bytes]:
        """Yield the audio chunk that follows each requested frame. Chunks may be empty."""
        if not self.sound_size:
            yield from (b"" for _ in frame_nos)
            return
        with files.open_input(self.path + SOUND_SUFFIX) as stream:
            for frame_no in frame_nos:
                start, stop = self.sound_offset(frame_no), self.sound_offset(
                    frame_no + 1
                )
                yield stream.read_at(stop - start, start)


def read_byte_range(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield the byte range ``[start, stop)`` of a file in chunks of at most ``CHUNK_BYTES``."""
    with files.open_input(path) as stream:
        for offset in range(start, stop, CHUNK_BYTES):
            yield stream.read_at(min(CHUNK_BYTES, stop - offset), offset)
