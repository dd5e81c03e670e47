"""offerflow: offer decisioning with multi-armed bandits on Spark.

The package turns raw marketing tables (a prospect base, an offer catalog, impression
and conversion logs, decision requests and their audit trail) into clean tables, bandit
policies fitted as distributed aggregates, auditable decisions, off-policy evaluation,
fairness and drift reports, and TF-IDF grounding of decisions in policy documents.

Layout:
  sources/    readers and writers of tables and files
  functions/  column expressions (keyed uniforms, scoring, tokenising)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a folder of tables
  streaming/  Structured Streaming versions of ingest, rewards, statistics and serving
"""

__version__ = "0.1.0"
