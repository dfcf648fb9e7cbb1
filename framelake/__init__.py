"""Search, cut and deduplicate a video and image library with Spark."""

from framelake.session import build_session, prepare
from framelake.sources.library import Library

__all__ = ["Library", "build_session", "prepare"]
