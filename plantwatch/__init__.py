"""plantwatch: health monitoring for tree-shaped cable plants on Apache Spark.

The library turns a device file with parent pointers into stored paths to the
root, parses modem telemetry, flags faults with threshold rules, rolls faults
up from households to the equipment above them by majority vote, keeps the
results in keyed tables, and answers upstream, downstream and route queries
for any device.  Every step is a DataFrame transformation, so the same code
serves batch jobs and Structured Streaming micro-batches.

Layout:

* ``functions`` - column expressions (wire parsing, rules, text cleaning).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``sources`` / ``sinks`` - readers and writers at the edges.
* ``streaming`` - the streaming jobs built on the operators.
* ``plans`` - ready-made jobs that take a folder of input tables.
"""

__version__ = "0.1.0"
