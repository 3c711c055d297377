"""vulnlake: a Spark-native lake for a software-weakness catalog, code intake,
token attributions, catalog search and workspace telemetry.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession and the folder that holds the input tables) and builds a lazy
plan; nothing is computed until the caller acts on the result.
"""

__version__ = "0.1.0"
