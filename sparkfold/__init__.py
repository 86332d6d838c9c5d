"""sparkfold: tabular, text and vector analytics expressed as Spark DataFrame jobs.

Subpackages
-----------
sources    readers and writers: project tables, delimited text tables, CSV, summary lines
functions  column expressions: tag splitting, text normalisation, number parsing, vectors
operators  DataFrame -> DataFrame building blocks: ranking, moments, positions, TF-IDF,
           regression statistics and locality-sensitive hashing
models     pyspark.ml estimators and models that can be saved and reloaded
plans      end-to-end jobs over the project tables, one function per job
streaming  incremental versions of the counting and summary jobs
apps       command-line batch applications for spark-submit
"""

__version__ = "0.1.0"
