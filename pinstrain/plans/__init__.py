"""Jobs over a folder of Parquet tables, each a function of (spark, tables_dir) returning a DataFrame.

feeds: cleaning, per-value normalisation and quality of the transaction feeds.
scoring: monthly totals to recency-weighted loads and z-scores, rankings, score files.
directory: the post-office directory to a geo master, its quality and CSV output.
reports: scores matched to the geo master; priority list and summaries.
maps: boundary edges, containment, map markers and heat grid.
raw_files: delivered CSV lines parsed, audited, appended and scored.
history: delivery store, weekly as-of scores, baseline scaler, band changes, district trends.
sketches: approximate distinct counts, quantiles and hot pincodes.
run: the whole analysis end to end.
reference_sql: plain SQL statements of some results, for checking with DuckDB.
"""
