"""End-to-end plans over a folder of landed tables, one function per published query.

Each query function takes ``(spark, source_dir)`` and returns a DataFrame; the
jobs among them also write the tables they are responsible for.
"""
