"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames: packing, secret scanning,
near-duplicate search, top-k search, BPE encoding, chat formatting, token
counting, quality rules, main-text extraction and language identification.
:mod:`painel.llm.queries` applies them to whole tables.
"""
