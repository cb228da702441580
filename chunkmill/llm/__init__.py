"""Prepare a text corpus for training language models: label, deduplicate, scan, mix, shard and format it.

Each module defines one DataFrame transformation, followed by the job that applies it to the input tables
in ``data_dir``. Documents have an integer ``doc_id`` column and a ``text`` column. Nothing else in chunkmill
depends on this package.
"""
