"""Readers for the live message log, upload notifications and uploaded objects."""

from eventpipe.sources.files import load_uploaded_files, read_file_lines
from eventpipe.sources.merge import file_records, live_records, merge_sources
from eventpipe.sources.messages import MessageSource, deduplicate_message_stream, message_stream, read_messages
from eventpipe.sources.notifications import match_files, notification_uri, read_notifications

__all__ = [
    "MessageSource",
    "deduplicate_message_stream",
    "file_records",
    "live_records",
    "load_uploaded_files",
    "match_files",
    "merge_sources",
    "message_stream",
    "notification_uri",
    "read_file_lines",
    "read_messages",
    "read_notifications",
]
