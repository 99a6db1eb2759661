"""Structured Streaming jobs: camera ingest, running counts, line echo, previews."""

from cellar.streaming.counts import (
    record_key_running_count,
    running_count_by_camera,
    start_camera_counts,
    start_key_counts,
)
from cellar.streaming.echo import (
    preview_sink,
    socket_line_echo,
    start_console_preview,
    start_line_echo,
    start_preview,
    start_socket_echo,
)
from cellar.streaming.ingest import camera_event_ingest, start_camera_ingest

__all__ = [
    "camera_event_ingest",
    "preview_sink",
    "record_key_running_count",
    "running_count_by_camera",
    "socket_line_echo",
    "start_camera_counts",
    "start_camera_ingest",
    "start_console_preview",
    "start_key_counts",
    "start_line_echo",
    "start_preview",
    "start_socket_echo",
]
