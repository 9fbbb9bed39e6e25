"""Structured Streaming jobs.

Each job is a function that returns a configured writer, which `runner.start` or `runner.drain` then
runs with a checkpoint. No job sets a watermark, so late and duplicate messages are always included.
"""
