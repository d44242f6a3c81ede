"""reelframe: film-catalog reports, schema profiling and record masking on Spark.

Every public function takes and returns Spark DataFrames (or paths), so the
whole job stays a single lazy plan that Catalyst optimizes and the cluster
executes.  Sub-packages:

- ``sources``   readers and writers (typed TSV, catalog tables, dumps, JSON lines)
- ``functions`` column expressions (missing-value tokens, decades, value patterns)
- ``operators`` reusable DataFrame operators (ranking, sketches, graph, models)
- ``plans``     the jobs themselves (catalog reports, dump merging, profiling, masking)
- ``streaming`` Structured Streaming versions of the feed and dump jobs
"""

__version__ = "0.1.0"
