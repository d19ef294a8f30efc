"""Spark-native jobs for review-sentiment and handwritten-digit classification.

The package is organised by kind of work:

* ``sources``   -- readers that land raw tables (current reviews, zip archives,
  wide digit tables, canvas uploads, training logs) and writers for exports.
* ``functions`` -- Column -> Column helpers (text cleaning, hashing, image arrays).
* ``operators`` -- DataFrame -> DataFrame building blocks (n-grams, vocabularies,
  TF-IDF, splits, ranks, AUC, blends, augmentation, linear models).
* ``plans``     -- end-to-end jobs that compose the operators, each callable as
  ``job(spark, root)`` where ``root`` is the folder holding the input tables.
* ``streaming`` -- Structured Streaming versions of the landing and scoring jobs.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own code inside the Python tasks that need it (Arrow
# batch functions), so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
