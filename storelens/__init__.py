"""storelens: retail analytics jobs written on Spark DataFrames.

The package turns the raw files of an online store (sales lines, customers, tax
rates, coupons, marketing spend), its market feeds (price ticks and news read
from a message broker), its assistant's chat log and its uploaded PDF pages into
a star schema, data-quality reports, semantic metric answers, customer
segments, enriched stream tables, a vector index and a conversation store.

Layout:

* ``functions``  -- Column expressions (date parsing, pricing rules, labels).
* ``sources``    -- readers and writers at the edges (tables, CSV, outputs).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``streaming``  -- Structured Streaming jobs over the broker feed.
* ``plans``      -- end-to-end jobs of signature ``(spark, table_dir)``.
"""

__version__ = "0.1.0"
