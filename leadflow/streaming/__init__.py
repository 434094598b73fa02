"""Streaming jobs that update tables as files arrive.

Each takes a session, the stored tables' directory, an output directory and ``StreamSettings``, and
returns its table once the stream terminates. No job uses a watermark, because late data must never be
dropped. All jobs are idempotent: replaying a batch does not change the result.
"""
