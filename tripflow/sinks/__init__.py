"""Writers: plain, partitioned and incremental table writes, and keyed
upsert sinks for streams."""
