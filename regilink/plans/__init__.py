"""Jobs that write to the data lake: full refresh and incremental updates."""
