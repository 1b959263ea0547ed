"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses a watermark, because reports can arrive years late and must still be counted. State
remains bounded because it is aggregated by district and calendar day.
"""
