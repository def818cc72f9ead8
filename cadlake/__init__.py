"""cadlake: company-registry enrichment and location quality on Spark.

Sheets of supplier items keyed by Brazilian company IDs (CNPJ) are cleaned,
deduplicated and joined to registry answers that were already fetched, with a
fallback between sources. Declared cities are validated against the official
city lists, tagged with metropolitan regions and compared with the registered
location. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
