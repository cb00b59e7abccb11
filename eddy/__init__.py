"""eddy: event-stream analytics on Apache Spark.

Word counts, event-time sensor window averages with late-data handling,
keyed running state, temporal joins that price requests against changing
factors, partitioned-log record jobs (offsets, replay, routing, archiving),
Avro message encoding with schema evolution, and k-means clustering of trip
locations -- all written as DataFrame / Spark SQL / Structured Streaming jobs.

Layout:
    eddy.sources    -- readers: tables, text files, CSV trips, record logs, Avro files
    eddy.functions  -- Column expressions (tokenizers, Celsius, murmur2, Avro codec, ...)
    eddy.operators  -- DataFrame -> DataFrame batch operators
    eddy.streaming  -- Structured Streaming jobs (watermarks, state, sinks, restarts)
    eddy.plans      -- end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
