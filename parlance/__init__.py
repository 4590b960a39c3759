"""parlance: conversation analytics for chatbot and voice-bot data on Apache Spark.

The package turns landed API responses and bot-database snapshots into
day-partitioned history tables and daily reports (billing and IVR call flow),
all as DataFrame-to-DataFrame functions that Spark plans and distributes.

Layout:
    functions/  Column -> Column expressions (dates, markup, exact rounding, percent labels)
    sources/    readers: landed tables, JDBC by key range, paged REST API, JSON payloads
    operators/  reusable DataFrame steps: flattening, sessions, history-table writes
    plans/      the reports and derived tables built from those steps
    streaming/  Structured Streaming versions of the incremental tables
    jobs.py     one function per named job, taking (spark, data_dir)
    steps.py    each building block of the jobs, runnable on its own the same way
    store.py    where jobs keep their tables: the shared checkpoint directory
"""

__version__ = "0.1.0"
