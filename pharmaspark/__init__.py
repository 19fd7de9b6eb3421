"""pharmaspark: pharmacogenomic analytics on Spark.

Reads drug-screen measurements, cell-line expression matrices, a per-compound
model registry and user uploads; cleans and summarises them; and trains,
evaluates and applies one regression model per compound. Every job takes and
returns DataFrames and is planned by Spark SQL.

Layout
------
sources    readers of the input tables and files, and table writers
functions  column expressions (NaN handling, header parsing, literal parsing)
operators  reusable distributed operators (histograms, block correlation,
           Gram-matrix PCA, k-means, silhouette, snapshot merge)
plans      the jobs themselves, one function per report or pipeline step
streaming  Structured Streaming versions of the ingest and prediction jobs
"""

__all__ = ["session"]
