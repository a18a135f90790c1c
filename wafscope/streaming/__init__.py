"""Structured Streaming versions of the reports over the delivered log stream.

Every stream is checkpointed and writes through an exactly-once sink, so a
stopped query restarted from its checkpoint neither loses nor repeats rows.
Lateness is decided per row by explicit predicates on ``ingested_at``, so the
result does not depend on how the input is cut into micro-batches; watermarks
only decide when a group is final and its state can be dropped.
"""
