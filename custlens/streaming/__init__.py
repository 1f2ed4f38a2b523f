"""Structured Streaming jobs that incrementally update output tables.

Each module has a ``start`` function, which takes a stream and an output folder, and a ``read``
function for the stored result. Lines can arrive weeks late and must not be dropped, so no job sets
a watermark. A job restarted on the same folder resumes from its checkpoint without losing or
duplicating rows.
"""
