"""Structured Streaming jobs: punch files as they land and staged punches as they arrive.

Every query keeps a checkpoint folder, so a restart after a stop neither
skips nor repeats input. Sinks are append-only folders whose rows carry the
micro-batch id; a replayed batch overwrites its own folder, and readers take
the latest version of each key. By default a query processes what has
landed and stops (``availableNow``); pass ``trigger={"processingTime":
"1 minute"}`` to keep it running.
"""
