"""DataFrame-to-DataFrame operators: hierarchy, rollups, spatial joins, imputation,
warehouse maintenance, data quality and the price model."""
