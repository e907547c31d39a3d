"""creditlens: loan-default risk and customer-feedback analytics on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``    declared schemas and readers for the customer extracts,
                 the feedback log and the word lists;
* ``functions``  column-level helpers (exact rounding, code decoding, regexes);
* ``operators``  reusable relational and modelling operators;
* ``plans``      the named jobs that compose operators into reports;
* ``streaming``  incremental versions of the feedback jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
