"""Structured Streaming jobs that tolerate out-of-order and duplicate rows.

A watermark would drop the out-of-order rows from late files, so the jobs store their state in
tables instead. Each micro-batch reads only the keys and months it affects. Progress is checkpointed
under the run's output folder and every write is keyed by batch ID, so a restarted job resumes where
it left off with exactly-once semantics.
"""
