"""camadas: a layered (bronze, silver, gold) warehouse built as Spark jobs.

The package decodes landed API pages, reloads bronze tables without losing
data on failure, publishes silver views and contract-checked gold tables,
audits keys and freshness, and runs the analytics built on the current state
of each source. Every job is a DataFrame plan: Catalyst prunes columns and
pushes filters to the Parquet scans, and the only shuffles are the grouping,
deduplication and join keys each job needs.

Subpackages:
    functions  column expressions (name keys, dates, tax ids, contacts)
    sources    readers for bronze tables and landed API responses
    operators  reusable DataFrame operators (dedup, checks, sinks, merges)
    plans      the warehouse models and the analytic jobs
    streaming  Structured Streaming ingest jobs
"""

__version__ = "0.1.0"
