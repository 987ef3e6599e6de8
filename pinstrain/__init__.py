"""pinstrain: where demand for a service runs unusually high, per six-digit postal code.

Subpackages: `functions` (column expressions), `operators` (DataFrame to
DataFrame steps), `sources` (readers, parsers and writers), `plans` (jobs
over a folder of tables) and `streaming` (jobs that keep results current as
deliveries land).
"""
