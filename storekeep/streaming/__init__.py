"""Streaming jobs that update results incrementally as rows arrive.

Late data must always be processed, so it cannot be dropped by a watermark. Instead of holding all history in a state
store, most streams keep it in date-partitioned tables, and each micro-batch reads only the affected partitions.
"""
