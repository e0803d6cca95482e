"""Jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (``event_log``,
``messages``, ``delivery_receipts``, ``checkpoint_offsets``, ``draft_reads``).
"""
