"""Structured Streaming jobs.

Invoice lines and scores can arrive weeks late and must still be processed, so no job uses a watermark. Each job stores
its checkpoint and tables in one output directory; restarting from that directory neither loses nor duplicates rows.
"""
