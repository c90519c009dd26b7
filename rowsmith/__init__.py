"""rowsmith: relational table work for hotel, staff and bank data on Apache Spark.

The package turns the jobs a small operational database runs (reports, keyed
updates and deletes, schema changes, constraint checks, change logs with
savepoints, guarded ledger posting, word search, snapshots and entitlement
reports) into DataFrame jobs that Catalyst plans and a cluster runs.

Layout:
    functions   column expressions (text matching, words, dates, money)
    operators   DataFrame -> DataFrame building blocks, free of any schema
    sources     declared table schemas, readers, the versioned table store,
                physical layouts and snapshots
    plans       the jobs bound to the hotel, staff and bank tables
    streaming   the same jobs run continuously with Structured Streaming
"""

__version__ = "0.1.0"
