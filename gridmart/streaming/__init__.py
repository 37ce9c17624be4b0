"""Structured Streaming jobs: validation as events land, and a continuously maintained mart.

Sources are Parquet files landing in a folder (or matching a glob). Every
job keeps its progress in a checkpoint folder, so stopping and starting
again resumes where it left off without losing or repeating rows.
"""
