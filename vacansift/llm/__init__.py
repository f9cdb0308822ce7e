"""Filter, deduplicate, mix and shard a text corpus for language model training.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`. Unless documented otherwise,
it returns one row per input row, with new columns added. An input column with the same name as a new
column is overwritten; all others pass through, regardless of name. Empty input produces empty output,
and text length is limited only by the memory available to a single task.
"""
