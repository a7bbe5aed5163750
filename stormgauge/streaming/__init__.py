"""Structured Streaming jobs over the traffic feed.

The feed is read as a file stream.  Event time is the repaired reading time;
a watermark bounds how late a reading may be, windows are emitted once in
append mode when the watermark passes them, and every sink is a file table
with a checkpoint, so a restarted query neither loses nor repeats output.

A bounded replay (a finished folder of files) would leave the newest windows
open forever, because only later data moves the watermark.  ``finish``
therefore appends an end-of-input marker to a small control stream that is
unioned with the data: the marker moves the watermark past every window and
is then filtered out before any aggregation or join.
"""
