"""Whole jobs over a table root.

Each job takes a SparkSession and the root folder of the input tables, reads
only the columns it needs, runs the operators and writes its side outputs
under ``out`` (by default a fresh folder under ``spark.checkpoint.dir``).  It
returns its main result as a DataFrame.
"""
