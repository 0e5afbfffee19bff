"""tessera: Spark-native analytics over weather, labour, election, survey, text,
rating, quiz and citation data.

Every job is a plain function over DataFrames. Readers in ``tessera.sources`` turn
raw inputs (fixed-width lines, block text, XML, quoted multi-line CSV) into typed
DataFrames; ``tessera.operators`` holds reusable relational, statistical, graph
and model building blocks; ``tessera.plans`` composes them into the reports, one
function per report, each taking ``(spark, data_dir, **parameters)``;
``tessera.streaming`` keeps a readings table current from a stream of deliveries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
