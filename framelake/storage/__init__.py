"""Shared storage: file access, checkpoints and atomically published outputs."""
