"""Sales analytics and automatic stock replenishment for supermarket chains, on PySpark.

Shoppers buy in stores, stores reorder from a central warehouse, and daily sales determine the
warehouse's next reorder points. Each package builds on those listed before it:

- ``functions``: column expressions.
- ``sources``: readers and writers.
- ``operators``: DataFrame transformations.
- ``models``: fitted models and planning estimates.
- ``plans``: batch jobs that commit their results.
- ``streaming``: Structured Streaming jobs.
- ``queries``: predefined reports over a directory of tables.

``cli`` runs any job or report from the command line. The optional package ``llm`` prepares text for
language-model training; nothing else depends on it.
"""
