"""Training-data operators over text tables: filtering, de-duplication, tokenization, audits.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds the
runs over a folder of tables.
"""
