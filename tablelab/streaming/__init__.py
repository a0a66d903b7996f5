"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, updates an output table, stops, and
returns that table. Progress is checkpointed alongside the table, so rerunning with the same
``output_dir`` resumes after a clean stop or a crash without losing or duplicating rows.
"""
