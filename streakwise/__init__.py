"""Event-time sessionization and streak ranking on Spark.

The package groups keyed events (cab trips between a pickup and a drop-off
zone, users' clicks, ...) into unbroken streaks separated by an inactivity gap,
measures each streak, and ranks the longest ones. The same operators run on
batch tables and on Structured Streaming, together with the ingest (gzip CSV,
JSON messages from a topic or a folder), profiling and delivery (topic,
folder, landing table) around them.

Sub-packages:

* ``functions`` - column expressions: tolerant casts, millisecond times, JSON.
* ``operators`` - DataFrame -> DataFrame operators: sessionize, rank, profile.
* ``sources``   - readers and writers: tables, CSV files, topic, landing table.
* ``streaming`` - the streaming session job and its exactly-once sinks.
* ``plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
