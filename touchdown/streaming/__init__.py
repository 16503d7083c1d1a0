"""Structured Streaming jobs: the landing stream, idle-session flushing and live counts.

Feed time is kept exact by a first stream that stamps every report with the
watermark in force when its message arrived (see :mod:`annotate`); the
stateful streams that follow read those stamped rows and use Spark's own
watermark only to decide when state may be emitted and dropped.
"""
