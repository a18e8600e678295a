"""kerbside: road-crash analytics on Spark.

The package loads raw crash extract tables (persons, units, charges, damages,
licence endorsements and restrictions) and the crash report feed, and answers
questions about fatalities, injuries, hit-and-runs, alcohol, damage and
speeding as lazy DataFrame plans.

Layout:

* ``sources``   -- reading the extract and report tables, CSV in and out.
* ``functions`` -- column expressions: lenient numbers, damage levels, VINs,
  age bands, UTC calendar fields.
* ``operators`` -- reusable relational building blocks (unit-key joins, group
  exclusion, top-k membership, ranking, current report selection, connected
  components, stratified sampling).
* ``plans``     -- the analyses themselves, each a function from DataFrames to
  a DataFrame, plus ``*_job(spark, data_dir)`` wrappers that load the tables.
* ``session``   -- session settings and the shared work folders.
* ``report``    -- the command line for the batch report.
* ``streaming`` -- Structured Streaming jobs over the report feed and
  incremental person files.
"""
