"""Inputs and outputs: table readers, history and live sinks, the poller."""
