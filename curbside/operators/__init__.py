"""Generic DataFrame operators the jobs are built from.

* :mod:`~curbside.operators.schema`: aligning and merging tables whose schemas drift
* :mod:`~curbside.operators.cleaning`: sentinel codes, dates, sparse columns, null defaults
* :mod:`~curbside.operators.profiling`: shape and missing values in one scan
* :mod:`~curbside.operators.counting`: group counts, revenue, shares
* :mod:`~curbside.operators.ranking`: top-k overall and per group, ordered indexes
* :mod:`~curbside.operators.sampling`: keyed samples and splits
* :mod:`~curbside.operators.sketches`: approximate distinct counts, quantiles, heavy hitters
* :mod:`~curbside.operators.versions`: repeated keys, current versions, upserts
* :mod:`~curbside.operators.validation`: rule checks and failure counts
"""
