"""Structured Streaming jobs that keep warehouse tables up to date.

These tables accept arbitrarily late data, so a watermark cannot bound the state store. Instead, each job keeps its
state in warehouse tables and commits its state, output and micro-batch ID atomically.
"""
