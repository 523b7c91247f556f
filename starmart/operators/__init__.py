"""Reusable table operators: publishing, data checks, last-write-wins upserts, routing."""
