"""Query plans for ordered, per-key processing that stay parallel under key skew.

A window partitioned by key sends all of a key's rows to one task. These plans split hot keys into consecutive
*blocks*, reduce each block to a summary, and seed every block with the merged summary of the preceding blocks. Streams
carry state between micro-batches the same way, so one operator supports both batch and streaming input.
"""
