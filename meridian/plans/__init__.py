"""Jobs over the operational tables: each reads its tables from a data folder,
runs the operators and returns a DataFrame.  The enrichment job also loads
its result into the warehouse table."""
