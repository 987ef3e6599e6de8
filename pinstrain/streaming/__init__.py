"""Structured Streaming jobs that keep monthly totals and scores current as deliveries land."""
