"""Preparing text corpora for language-model training, as Spark jobs.

Cleaning (language, toxicity, quality rules and scores, near-duplicates), mixing
sources, scoring with a language model, tokenizing to packed files, packing into
sequences, and nearest-neighbour search over embeddings. ``eddy.llm.jobs`` has one
job per task over a folder of tables; the other modules hold the operators.
"""
