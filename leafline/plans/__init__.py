"""End-to-end jobs: each reads a data folder, runs one report or load, returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults of the monitoring application; ``data_dir`` holds the tables by
name (see ``leafline.sources.tables``).
"""
