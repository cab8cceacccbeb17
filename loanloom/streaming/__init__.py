"""Streaming versions of the load, marts and reports, driven by files arriving in an inbox directory."""
