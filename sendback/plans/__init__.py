"""Jobs and reports. Each takes a SparkSession and a source (a data directory or ``Inputs``).

Jobs also take an ``output`` root, under which every run publishes a new version. If it is omitted,
they write to a scratch directory and only the returned DataFrame should be used.
"""
