"""Structured Streaming jobs: micro-batches are applied to versioned snapshot tables.

Each micro-batch writes the table version ``batch_id + 1``; a version that is already complete
is never rewritten, so a micro-batch replayed after a restart changes nothing, and the stream's
checkpoint makes the source resume after the last committed batch.
"""
