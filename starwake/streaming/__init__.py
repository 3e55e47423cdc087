"""Jobs that read raw hits as a file stream and update tables incrementally as runs are ingested.

Late-arriving hits are always processed, so a watermark could never evict state. State is therefore
kept in warehouse tables rather than a state store: tables that grow over time are partitioned by
day, and each micro-batch reads and rewrites only the affected partitions.
"""
