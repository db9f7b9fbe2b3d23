"""epiforge: an epidemic-surveillance warehouse built on Spark DataFrames.

The package turns raw outbreak feeds (COVID-19, H1N1, SARS, monkeypox), a
country payload, a GDP payload and keyed attribute documents into a small
snowflake warehouse (disease, climat_type, continent, region, country,
country_climat_type and statement), and answers the warehouse's reads and
writes as set-based Spark jobs.

Layout:

* ``functions``  Column -> Column helpers (parsing counts, dates, money, names).
* ``sources``    readers and writers (CSV, zipped CSV, JSON documents, JDBC,
                 versioned Parquet tables).
* ``operators``  reusable DataFrame -> DataFrame building blocks (place-name
                 resolution, roll-ups, id assignment, checks, maintenance).
* ``plans``      the user-facing jobs, each a function of (spark, data_dir).
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
