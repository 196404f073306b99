"""tarifflow: customs-tariff data jobs on Apache Spark.

Turns landed tariff publications (HTML pages, XML tax responses, word boxes
of schedule PDFs, stacked PDF table rows, CSV files) into clean tables of
Harmonized System codes, duty rates, agreement preferences and VAT rates.

Subpackages:
    sources    readers for the landed tables, document selection, HTML/XML
               element scan, CSV, JSON state and snapshot IO, request manifests
    functions  column expressions for codes and text (JVM-side, codegen)
    operators  DataFrame -> DataFrame operators: extraction, layout, repair,
               filters, lookups, aggregates, ordering
    plans      end-to-end jobs, one function ``job(spark, root)`` per query
    streaming  incremental VAT state maintained with Structured Streaming
"""

__version__ = "0.1.0"
