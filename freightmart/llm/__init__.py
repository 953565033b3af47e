"""Prepare text for training language models: filter, deduplicate, score, mix and pack it.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. They select only
the columns they need, so extra input columns never collide with output columns. Throughout this
package, words are delimited by spaces, tabs and ASCII line breaks, and null text counts as empty.
"""
