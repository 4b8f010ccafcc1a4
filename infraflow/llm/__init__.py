"""Text-corpus preparation for language-model training data.

Each module holds one operator on DataFrames and the job that runs it over a
folder of tables: language identification, line and document deduplication,
repeated-passage removal, benchmark decontamination, toxicity and
language-model scoring, quality scoring, embedding deduplication, hard-negative
mining, URL filtering, the interaction of text filters, and packing.
"""
