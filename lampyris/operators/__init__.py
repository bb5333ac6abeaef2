"""DataFrame-to-DataFrame operators over telemetry tables."""
