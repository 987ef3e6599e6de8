"""DataFrame to DataFrame steps of the analysis; none of them reads or writes paths."""
