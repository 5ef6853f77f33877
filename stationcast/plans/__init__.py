"""Predefined queries over an export directory: functions of `(spark, data_dir)` that return a DataFrame.

The directory contains the feeds defined in `stationcast.sources.feeds` and is never modified. Plans that run
a job use a scratch `Store` on top of it, so they serve as both reports and dry runs of the jobs.

Each module has a companion `*_sql` module with an independent DuckDB SQL reference implementation, where
the results can be expressed in SQL. The tests compare the two.
"""
