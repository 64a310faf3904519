"""taxoprofile: taxonomic profiling of sequencing samples as Spark DataFrame jobs.

The library reads FASTQ and FASTA records, a taxonomy and the outputs of classifier runs,
and turns them into read-QC curves, a minimizer index, per-read classifications, clade
reports, abundance estimates and taxon-by-sample matrices.  Every operator is a function
from DataFrames to a DataFrame; nothing is collected to the driver except small
validation results and pivot labels.
"""

__all__ = ["session", "tables"]

import sys as _sys

try:
    # Ship the library's own functions to Python workers by value, so executors need
    # only PySpark, NumPy and PyArrow installed, not this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
