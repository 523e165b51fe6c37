"""saleslake: batch and streaming Spark jobs for a shop's order and event data.

Sub-packages: ``sources`` (readers), ``sinks`` (writers), ``functions``
(Column and SQL functions), ``operators`` (DataFrame building blocks),
``plans`` (batch jobs taking a session and a folder of tables) and
``streaming`` (Structured Streaming jobs).
"""
