"""parcelworks: residential mass-appraisal analytics on Spark.

The package turns yearly building records and recorded sales into modelling
tables, parcel values, ratio studies, explanations and data-quality reports.
Every operator is a DataFrame -> DataFrame function (or a Spark ML stage), so
Catalyst plans the whole chain and the work is partitioned across a cluster.

Layout:
    sources    -- declared-schema readers and Parquet / CSV writers
    functions  -- column expressions and distributed ranking / quantile helpers
    operators  -- the appraisal operators, grouped by stage
    plans      -- end-to-end jobs that read a tables folder and return a result
    streaming  -- the incremental sale-ingest job
"""

from parcelworks.config import ValuationSettings

__all__ = ["ValuationSettings"]
