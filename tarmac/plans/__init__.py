"""Whole jobs over a folder of line tables.

Each query function takes ``(spark, root)``, where ``root`` is a folder
holding the line tables ``flight_lines``, ``carrier_lines`` and
``text_lines`` as Parquet, and returns a DataFrame.  Functions ending in
``_job`` read a line table, compute, and write text output, failing when
the output already exists.
"""
