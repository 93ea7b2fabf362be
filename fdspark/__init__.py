"""fdspark: clean and profile delimited tables and find their functional dependencies with PySpark.

The main entry points:

* ``fdspark.plans.discovery.discover_dependencies`` (and ``discover_exact``,
  ``discover_soft``, ``discover_delta``, ``discover_exact_by``) find minimal
  exact, soft and delta dependencies in any DataFrame;
* ``fdspark.operators.measures`` scores given candidates (pair counts, group
  statistics, purity, peak ratio, capped edit distance);
* ``fdspark.operators.profiling`` and ``fdspark.operators.cleaning`` profile,
  prune and clean tables;
* ``fdspark.sources`` reads tables, raw snapshot lines and delimited text;
* ``fdspark.streaming`` keeps ingestion and verdicts current on arriving lines;
* ``fdspark.jobs`` holds ready-made jobs of (spark, base_dir).
"""
