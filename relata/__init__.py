"""relata: Spark-native jobs for a site's relational data.

The site combines a social network, a shop and a chess club over one set of
user accounts.  The package turns the everyday work on such data into Spark
DataFrame jobs that run unchanged from a laptop to a large cluster:

* ``sources``   table specs (types, keys, references, domains, defaults),
                explicit-schema reads and a versioned Parquet table store;
* ``functions`` column expressions (completed years, legacy stamp parsing,
                Fibonacci numbers, name keys) that stay inside the JVM;
* ``operators`` reusable DataFrame -> DataFrame operators: arg-max per group,
                consecutive ids, integrity checks, guarded updates, merges;
* ``plans``     the site's reports, maintenance jobs and loads, each a function
                of ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` Structured Streaming forms of the audit log and the clock guard.
"""

__version__ = "0.1.0"
