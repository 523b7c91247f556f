"""starmart: a PySpark library for a dental-appointment star-schema warehouse and a keyed-item store.

It loads appointment facts from staged CSV files, derives the date, dentist, patient and treatment
dimensions and a financial KPI view, runs not-null, uniqueness and accepted-value checks, keeps keyed
sensor, event and config tables current with last-write-wins upserts, and exports them as JSON Lines
snapshots, once or periodically with Structured Streaming. Everything is built from DataFrame and SQL
operations so that Catalyst plans it and the work spreads over the cluster.
"""
