"""Structured Streaming versions of the feed jobs.

Landed files are read as a file stream with a declared schema; progress and
operator state live in a checkpoint folder, so a stopped query resumes where
it left off. Appends go to the file sink, whose commit log makes every
micro-batch land exactly once; keyed upserts go through ``foreachBatch`` into
a versioned table, where a replayed batch is a no-op.
"""
