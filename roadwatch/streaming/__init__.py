"""Structured Streaming jobs: tumbling-window aggregation emitted once per
closed window, late rows to a side output, flush at end of input, restart
from a checkpoint; plus incremental upserts and file-at-a-time loading."""
