"""Column expressions: message parsing, time axes, day arithmetic, records."""
