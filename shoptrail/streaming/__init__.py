"""Structured Streaming jobs that update stored tables as files are added to an input table.

By default, a job processes all available data, stops, and returns its table. Rerunning it with the
same ``output_dir`` resumes from its checkpoint. If its ``TriggerConfig`` has an interval, the job
keeps running instead.

The jobs use no watermarks, because events and duplicates arrive weeks late and must be counted
exactly once. State therefore grows with the number of distinct events and is kept on disk in
RocksDB.
"""
