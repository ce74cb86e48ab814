"""Reading the shop's tables and raw lines, and writing results.

``tables`` reads the typed input tables with their fixed schemas; ``landing``
and ``access_log`` turn raw text lines into typed rows plus a quarantine of
rejected lines; ``text_files`` reads folders of text files; ``sinks`` writes
partitioned Parquet outputs, and ``keyed`` has tables that are merged batch by batch.
"""
