"""Readers for library tables and for folders of video and image files."""
