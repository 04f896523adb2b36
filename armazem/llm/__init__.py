"""Training-data operators: near duplicates, private data, page text, language models,
vector search, benchmark leaks, language, web archives, sequence packing and text quality.

Each module holds one operator with a general interface; `queries` applies them
to whole tables.
"""
