"""Preparation of text corpora for language-model training.

Each module holds one operator on document tables (``doc_id``, ``text``,
``source``); :mod:`spokeyard.llm.queries` applies them to a folder of tables.
"""
