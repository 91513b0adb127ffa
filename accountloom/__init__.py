"""A B2B customer 360 library built with Apache Spark.

The library ingests a CRM extract and external feeds, runs entity resolution on people and
companies, scores account health and builds segments, rankings and briefings from the scores.

Each domain package contains DataFrame transformations and a ``jobs`` module that runs them on
a directory of raw tables. ``python -m accountloom --help`` lists all jobs.
"""

__version__ = "0.1.0"
