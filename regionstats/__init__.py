"""Map-ready regional statistics on Spark.

The package turns large fact tables into the tables a choropleth map needs:
slicing and totalling by region, per-capita rates, name reconciliation,
boundary decoding, classification, regions without data, projection and
labelling. Everything is built from DataFrame and Column operations so that
Catalyst plans it and the work spreads over the cluster.

Modules:
    functions   Column expressions (dates, numbers, names, classes, projections).
    operators   DataFrame to DataFrame steps (filters, aggregates, lookups,
                latest-row merges, geometry, graphs, class breaks).
    sources     Table readers and writers (Parquet tables, CSV, TopoJSON).
    plans       End-to-end jobs that produce the map tables.
    streaming   Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
