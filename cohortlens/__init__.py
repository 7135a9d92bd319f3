"""cohortlens: profiling, testing and classifier evaluation for labelled tables on Spark.

Every operator takes DataFrames and returns DataFrames. Heavy work runs as Spark
SQL / Spark ML jobs; the driver only ever holds results sized by features,
classes, bins, parameter grids or models.

Layout:

* ``sources``    reading and writing tables, profile documents and models
* ``functions``  column-level helpers (rounding, hashing, tail probabilities, bins)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      the jobs that compose operators over concrete tables
* ``streaming``  incremental versions of the class-balance and scorecard jobs
"""

__version__ = "0.1.0"
