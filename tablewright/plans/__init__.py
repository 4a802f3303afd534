"""Query patterns that stay parallel on large and skewed tables: lookup joins, running totals and quantiles."""
