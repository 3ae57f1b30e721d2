"""Readers at the edges: input tables, device and household files, telemetry streams."""
