"""Readers and writers: input tables, text, landed files, streams and sinks."""

from cellar.sources.files import binary_files, decode_by_folder, split_pieces
from cellar.sources.literals import sliced_pair_rows
from cellar.sources.sinks import preview, write_text_by_tag
from cellar.sources.streams import kafka_records, replay_files, replay_table, socket_lines
from cellar.sources.tables import (
    MUTATION_SCHEMA,
    RECORD_SCHEMA,
    append_table,
    read_table,
    write_table,
)

__all__ = [
    "MUTATION_SCHEMA",
    "RECORD_SCHEMA",
    "append_table",
    "binary_files",
    "decode_by_folder",
    "kafka_records",
    "preview",
    "read_table",
    "replay_files",
    "replay_table",
    "sliced_pair_rows",
    "socket_lines",
    "split_pieces",
    "write_table",
]
