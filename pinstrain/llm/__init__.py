"""Preparation of text corpora for language-model training.

One module per operator: personal data, language identification, repeated
lines, near duplicates, language-model scoring, URL rules, benchmark
overlap, tokeniser fertility, source mixing, chat formatting, digests of a
corpus, phrases and token counts. Every module offers a DataFrame operator and
a job `fn(spark, tables_dir)` that applies it to a folder of tables.
"""
