"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must not be dropped, so a watermark could never evict operator
state. The jobs therefore keep their state in the output table itself: each micro-batch is
aggregated, then appended or merged into only the affected partitions. Memory use scales with batch
size rather than history, and adaptive query execution can split skewed keys, which it cannot do for
stateful operators.
"""
