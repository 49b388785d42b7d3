"""kiln: batch and streaming data jobs written as plain PySpark DataFrame code.

Subpackages:

* ``sources``   -- readers and writers (log lines, numbered text files, JSON rosters,
                   marker text, file trees, file views, directory sinks).
* ``functions`` -- column expressions (strict integer parsing, line and word
                   splitting, marker tokens, path helpers).
* ``operators`` -- DataFrame-in, DataFrame-out transforms (traffic totals, inverted
                   index, lookups, cell tables, file trees, compaction planning).
* ``plans``     -- whole jobs that compose sources, operators and sinks, and the
                   table-folder entry points that run them.
* ``streaming`` -- the transaction stream: parsing, watermarking, sliding windows
                   and the keyed upsert sink.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
